"""Hot key detection and salted joins for skewed data.

A monitoring bot's session or a shared user id can account for a third of a table. A small sample
identifies these keys and how many slices (salt buckets) each needs. Sampling only affects how work
is distributed: every row is processed, and the results do not depend on the sample.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.columns import is_in_null_safe
from footfall.operators.frames import create_local_df

MIN_SLICE_ROWS_SETTING = "spark.footfall.minSliceRows"
MIN_SLICE_ROWS = 50_000
MAX_TASK_ROWS = 80_000_000
SAMPLES_PER_SLICE = 16

# Slices are hash-partitioned. Keep them small so a task that receives several is not a straggler.
SLICES_PER_TASK = 16

# Caps the total slice count across all hot keys, which bounds the hot key data that is collected
# or broadcast. At this limit, slice size increases instead of slice count.
MAX_SLICES = 32_768


class HotKey(NamedTuple):
    """A skewed key value with its estimated row count and number of slices."""

    value: object
    rows: int
    slices: int


def find_hot_keys(df: DataFrame, key: str) -> list[HotKey]:
    """Return keys (including null) that fill at least half a task. Runs one job on the key column."""
    spark = df.sparkSession
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    fraction = min(1.0, SAMPLES_PER_SLICE / min_slice_rows)
    # The rollup's grand total sorts first. At most MAX_SLICES / 2 keys can fill two slices.
    top_counts = (
        df.selectExpr(key)
        .sample(fraction, seed=0)
        .rollup(key)
        .agg(
            F.expr(f"bigint(count(*) / {fraction}D) AS _rows"),
            F.expr("grouping_id() AS _is_total"),
        )
        .filter(f"_rows >= {2 * min_slice_rows}")
        .orderBy(F.desc("_is_total"), F.desc("_rows"))
        .take(MAX_SLICES // 2 + 1)
    )
    if not top_counts:
        return []
    total, *key_counts = top_counts
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    rows_per_task = min(total["_rows"] / num_tasks, MAX_TASK_ROWS)
    rows_per_slice = max(
        min_slice_rows, rows_per_task / SLICES_PER_TASK, total["_rows"] / MAX_SLICES
    )
    threshold = max(2 * rows_per_slice, rows_per_task / 2)
    return [
        HotKey(value, count, int(count / rows_per_slice))
        for value, count, _ in key_counts
        if count >= threshold
    ]


def filter_to_hot_keys(
    df: DataFrame, key: str, hot_keys: Sequence[HotKey]
) -> DataFrame:
    """Keep only rows with a hot key, using a predicate that Spark pushes down to the scan."""
    return df.filter(is_in_null_safe(key, [hot_key.value for hot_key in hot_keys]))


def is_file_scan(df: DataFrame) -> bool:
    """Return whether the DataFrame reads directly from files, with no union or aggregation."""
    try:
        return df.metadataColumn("_metadata") is not None
    except AnalysisException:
        return False


def row_index_salt(df: DataFrame) -> Column:
    """Return a uniformly distributed salt that spreads duplicate rows across partitions.

    The salt is a hash of the row's index in its Parquet file, so it is deterministic across scans
    and retries. It is 0 for all rows when ``is_file_scan`` is false.
    """
    if is_file_scan(df):
        return F.xxhash64(df.metadataColumn("_metadata")["row_index"])
    return F.expr("0L")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting keys that are skewed on the left side.

    Left rows with a hot key are assigned to its slices by a hash of all their columns, so prune
    unused columns first. Only right rows with a hot key are replicated. ``sample_from`` is a
    DataFrame with roughly the same keys as ``left_df`` that is cheaper to scan, such as its source
    table.
    """
    hot_keys = find_hot_keys(left_df if sample_from is None else sample_from, key)
    if not hot_keys:
        return left_df.join(right_df, key, how)

    schema = (
        StructType().add("_key", left_df.schema[key].dataType).add("_slices", "long")
    )
    slices_df = create_local_df(
        left_df.sparkSession, [(k.value, k.slices) for k in hot_keys], schema
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_slices_df = df.join(
            F.broadcast(slices_df), F.expr(f"{key} <=> _key"), "left"
        )
        return with_slices_df.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_key", "_slices", "_copy"
        )

    row_hash = f"xxhash64({', '.join(left_df.columns)}, _copy)"
    salted_df = add_salt(
        left_df.withColumn("_copy", row_index_salt(left_df)),
        f"if(_slices IS NULL, 0, pmod({row_hash}, _slices))",
    )
    replicated_df = add_salt(
        right_df, "explode(sequence(0L, coalesce(_slices, 1) - 1))"
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
