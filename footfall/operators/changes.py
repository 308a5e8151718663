"""Change sets that upsert or delete stored rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from footfall.operators.lookups import build_id_range_filter, anti_join_batch


def to_change_set(
    rows: DataFrame, version: int, remove: str | None = None
) -> DataFrame:
    """Add a version to each row and mark rows matching the ``remove`` condition as deletes."""
    return rows.selectExpr(
        "*", f"{version}L AS _version", f"{remove or 'false'} AS _removed"
    )


def get_change_schema(schema: StructType) -> StructType:
    """Return the table schema extended with the change set metadata columns."""
    return StructType(list(schema)).add("_version", "long").add("_removed", "boolean")


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the highest-version change per key. Keys must be unique within each change set."""
    version_rank = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY _version DESC)"
    )
    return (
        changes.selectExpr("*", f"{version_rank} AS _age")
        .filter("_age = 1")
        .drop("_age")
    )


def apply_changes(
    rows: DataFrame, changes: DataFrame, key: Sequence[str], sets: int
) -> DataFrame:
    """Apply upserts and deletes to ``rows``, using null-safe key matching.

    ``sets`` is the number of change sets in ``changes``. When the changes are small, Spark
    broadcasts their keys and the stored rows are not shuffled.
    """
    latest_changes = changes if sets == 1 else get_latest_changes(changes, key)
    upserts = latest_changes.filter("NOT _removed").selectExpr(*rows.columns)
    return anti_join_batch(rows, changes, key).unionByName(upserts)


def apply_changes_nearby(
    rows: DataFrame, changes: DataFrame, key: Sequence[str], sets: int
) -> DataFrame:
    """Run ``apply_changes`` with id range pruning. The first key column must be an id.

    Stored rows outside the changed id ranges skip the join, so they are not shuffled regardless
    of the size of the changes.
    """
    range_filter = build_id_range_filter(changes, key[0])
    merged_df = apply_changes(rows.filter(range_filter), changes, key, sets)
    return rows.filter(f"({range_filter}) IS NOT TRUE").unionByName(merged_df)
