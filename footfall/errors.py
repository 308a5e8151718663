"""Exceptions and validation helpers used by the jobs."""


class CheckFailed(RuntimeError):
    """Raised when a data quality check fails. The job has published none of the failing data."""


def require_equal(description: str, actual: object, expected: object) -> None:
    """Raise ``CheckFailed`` if a control total does not match the expected value."""
    if actual != expected:
        raise CheckFailed(f"{description}: found {actual}, expected {expected}")


def require_separate_paths(source: str | None, target: str) -> None:
    """Raise ``ValueError`` if a job's output path is the same as its input path."""
    if source == target:
        raise ValueError(
            f"{target} holds this job's input; give the output a location of its own"
        )
