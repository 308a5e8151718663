"""Reference implementations of the jobs in plain SQL for DuckDB.

The queries are not designed to scale. They provide an independent definition to test the jobs
against, which analysts can also read or run on a small extract. Each query lives in the ``sql``
directory next to its job and references the input tables by name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_FILES = (
    _PACKAGE_DIR / "sources/sql/parsed_lines.sql",
    _PACKAGE_DIR / "star/sql/distinct_rows.sql",
)


def plain_sql(job: Callable) -> str | None:
    """Return the SQL for a job with default arguments, or None if the job has no exact result."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.exists():
        return None
    query = sql_path.read_text(encoding="utf-8")
    shared_ctes = ",\n".join(
        path.read_text(encoding="utf-8").strip() for path in _SHARED_SQL_FILES
    )
    cte_pattern = "|".join(
        re.findall(r"^(\w+)(?: ?\([^)]*\))? AS ", shared_ctes, re.MULTILINE)
    )
    uses_shared_ctes = re.search(rf"\b({cte_pattern})\b", query)
    return (
        f"WITH\n{shared_ctes}\nSELECT * FROM (\n{query})" if uses_shared_ctes else query
    )
