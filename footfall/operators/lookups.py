"""Look up the stored rows that match an incoming batch without scanning the full history."""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns

MAX_ID_RANGES = 32
# Number of histogram buckets used to find the widest id gaps, where the ranges are split.
_ID_BUCKETS = 2_048


def build_id_range_filter(df: DataFrame, column: str) -> str:
    """Build a SQL predicate covering all ids in ``df`` with at most ``MAX_ID_RANGES`` + 1 tight ranges.

    Ids mostly increase over time, so those of a batch or period fall into a few narrow ranges.
    Filtering another table on these ranges enables data skipping through Parquet statistics.
    """
    bounds = named_columns(low=f"min({column})", high=f"max({column})")
    min_id, max_id, has_null = df.agg(*bounds, F.expr(f"any({column} IS NULL)")).first()
    ranges = []
    if min_id is not None:
        bucket_width = (max_id - min_id) // _ID_BUCKETS + 1
        buckets = df.dropna(subset=[column]).groupBy(
            F.expr(f"{column} DIV {bucket_width}L")
        )
        bucket_bounds = sorted(buckets.agg(*bounds).collect())
        gaps = [(left.high, right.low) for left, right in pairwise(bucket_bounds)]
        gaps = [gap for gap in gaps if gap[1] - gap[0] > bucket_width]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[:MAX_ID_RANGES]
        endpoints = sorted([min_id, *chain(*widest_gaps), max_id])
        ranges = zip(endpoints[::2], endpoints[1::2], strict=True)
    predicates = [f"{column} BETWEEN {start}L AND {end}L" for start, end in ranges]
    return " OR ".join([*predicates, f"{column} IS NULL" if has_null else "false"])


def semi_join_batch(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key is in the batch (null-safe). Batch keys need not be unique."""
    return _join_on_batch_keys(
        existing_df, batch_df.selectExpr(*key).distinct(), key, "left_semi"
    )


def anti_join_batch(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key is not in the batch (null-safe)."""
    return _join_on_batch_keys(existing_df, batch_df, key, "left_anti")


def get_new_records(
    batch_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one batch row for each key not in ``existing_df``. Key columns must be non-null."""
    key = list(key)
    new_df = batch_df.dropDuplicates(key).join(
        existing_df.select(key).distinct(), key, "left_anti"
    )
    return new_df.selectExpr(*batch_df.columns)


def _join_on_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    batch_keys = batch_df.selectExpr(*(f"{name} AS _batch_{name}" for name in key))
    join_condition = " AND ".join(f"{name} <=> _batch_{name}" for name in key)
    return existing_df.join(batch_keys, F.expr(join_condition), how)
