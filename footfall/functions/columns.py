"""Build Spark columns and SQL fragments from Python values and expression strings."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**exprs: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def is_in_null_safe(expr: str, values: Collection) -> Column:
    """Build an ``IN`` predicate in which a None in ``values`` matches null."""
    column = F.expr(expr)
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def literal(value: str | int | date) -> str:
    """Format a string, integer or date as a Spark SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def sql_literals(values: Iterable[str | int]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def case_when(
    cases: Iterable[tuple[str, str | int]], default: str | int | None = None
) -> str:
    """Build a ``CASE`` expression from ordered (condition, value) pairs and an optional default."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    else_clause = "" if default is None else f" ELSE {literal(default)}"
    return f"CASE {branches}{else_clause} END"
