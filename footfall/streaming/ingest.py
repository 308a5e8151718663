"""Append-only streams that load uploads into the raw tables and sessions into their fact table."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import literal, named_columns
from footfall.operators.frames import union_all
from footfall.rules import DEFAULT_RULES, Rules
from footfall.session import run_concurrently
from footfall.sources.csv_lines import (
    QUARANTINE,
    parsed_uploads,
    split_valid_and_quarantined,
)
from footfall.sources.layer import Layer
from footfall.sources.schemas import RAW_TABLES, SESSIONS
from footfall.star.facts import SESSION_ID, build_session_facts
from footfall.star.model import FACT_SESSIONS
from footfall.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    ReadTable,
    run_raw_table_stream,
    read_landing_stream,
    run_stream,
)
from footfall.streaming.state import insert_new_records


def stream_load_raw(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each newly uploaded line exactly once to its raw table or the quarantine table.

    Returns the loaded, quarantined and distinct id counts and the latest timestamp per file name.
    """
    layer = run_stream(
        read_landing_stream(spark, landing, pace), _append_lines, target, pace
    )
    loaded_dfs = [
        layer.read(table.name).select(
            named_columns(
                file_name=literal(table.file_name),
                id=table.key,
                created_at="created_at",
            )
        )
        for table in RAW_TABLES
    ]
    aggregates = named_columns(
        rows_loaded="count_if(reason IS NULL)",
        rows_quarantined="count(reason)",
        distinct_ids="count(DISTINCT id)",
        latest_created_at="max(created_at)",
    )
    lines = union_all([*loaded_dfs, layer.read(QUARANTINE)], fill_missing=True)
    return lines.groupBy("file_name").agg(*aggregates)


def stream_fact_sessions(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert each incoming session into the session fact table once, and return the table."""

    def read_sessions(read_table: ReadTable) -> DataFrame:
        return build_session_facts(read_table(SESSIONS), rules)

    layer = run_raw_table_stream(
        spark, raw, read_sessions, _append_new_sessions, target, pace
    )
    return layer.read(FACT_SESSIONS).selectExpr(
        "website_session_id",
        "user_id",
        "created_at",
        "session_date_key",
        "session_hour",
        "device_type",
        "traffic_source_type",
    )


def _append_lines(layer: Layer, lines: DataFrame) -> None:
    with parsed_uploads(lines) as parsed:
        tables = split_valid_and_quarantined(parsed)
        run_concurrently(
            layer.spark, lambda name: layer.append(name, tables[name]), tables
        )


def _append_new_sessions(layer: Layer, sessions: DataFrame) -> None:
    insert_new_records(layer, FACT_SESSIONS, sessions, [SESSION_ID])
