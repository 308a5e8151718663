"""Deduplicated and sampled extracts that jobs and reports can read instead of the raw tables."""

from pyspark.sql import DataFrame, Observation, SparkSession

from footfall.errors import require_equal, require_separate_paths
from footfall.functions.columns import named_columns
from footfall.operators.frames import create_local_df, deduplicate_by_key
from footfall.operators.skew import salted_join
from footfall.scratch import new_scratch_path
from footfall.session import run_concurrently
from footfall.sources.layer import Layer
from footfall.sources.schemas import ORDERS, PAGEVIEWS, RAW_TABLES, SESSIONS, RawTable
from footfall.sources.tables import RawTables
from footfall.star.facts import SESSION_ID
from footfall.star.model import open_star
from footfall.star.rollup import roll_up

_DEDUPE_REPORT_SCHEMA = "table_name string, rows_before long, rows_after long, rows_removed long, max_copies long"
_HASH_RANGE = 2**32


def dedupe_raw_tables(
    spark: SparkSession, raw: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated copies of the six raw tables and return duplicate counts per table.

    Rows are compared on all columns. If two different rows share a key, neither is dropped: the
    job raises ``CheckFailed`` and publishes nothing.
    """
    raw_tables = RawTables(spark, raw)
    layer = Layer(spark, target or new_scratch_path(spark, "deduped"))

    def deduplicate_table(table: RawTable) -> tuple:
        observation = Observation()
        distinct_df = (
            raw_tables[table]
            .groupBy(table.columns)
            .agg(*named_columns(copies="count(*)"))
            .observe(observation, *named_columns(max_copies="coalesce(max(copies), 0)"))
        )
        layer.replace(table.name, distinct_df.drop("copies"))
        written_df = layer.read(table.name)
        rows_after, key_count = written_df.selectExpr(
            "count(*)", f"count(DISTINCT {table.key})"
        ).first()
        require_equal(f"Distinct keys of {table.name}", key_count, rows_after)
        rows_before = raw_tables[table].count()
        return (
            table.name,
            rows_before,
            rows_after,
            rows_before - rows_after,
            observation.get["max_copies"] if rows_before else 0,
        )

    report = run_concurrently(spark, deduplicate_table, RAW_TABLES)
    layer.publish()
    return create_local_df(spark, report, _DEDUPE_REPORT_SCHEMA)


def sample_sessions(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    fraction: float = 0.1,
    seed: int = 7,
) -> DataFrame:
    """Write a deterministic session sample with all its pageviews and orders; return the sessions.

    Sampling uses a hash of the seed and session id, so each table is filtered as it is read and
    each session is selected independently of all other rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    raw_tables = RawTables(spark, raw)
    target = target or new_scratch_path(spark, "sample")
    sample_filter = f"pmod(xxhash64({seed}L, {SESSION_ID}), {_HASH_RANGE}) < {int(fraction * _HASH_RANGE)}"
    sessions_df = deduplicate_by_key(raw_tables[SESSIONS].filter(sample_filter))
    layer = Layer(spark, target)
    require_separate_paths(raw_tables.layer.uri, layer.uri)

    def write_sample(table: RawTable) -> None:
        sample_df = sessions_df
        if table != SESSIONS:
            matched_df = salted_join(
                raw_tables[table].filter(sample_filter),
                sessions_df.select(SESSION_ID),
                SESSION_ID,
                "left_semi",
            )
            sample_df = deduplicate_by_key(matched_df.select(table.columns))
        layer.replace(table.name, sample_df)

    run_concurrently(spark, write_sample, (SESSIONS, PAGEVIEWS, ORDERS))
    layer.publish()
    rollup_df = roll_up(open_star(spark, target), ["pageviews", "orders"])
    return rollup_df.select(SESSION_ID, "created_at", "pageviews", "orders")
