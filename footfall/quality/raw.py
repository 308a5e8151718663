"""Data quality checks and profiles for individual raw tables. Duplicate rows are included."""

import logging

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import CheckFailed, require_separate_paths
from footfall.functions.columns import literal, named_columns
from footfall.functions.numbers import rounded_percent
from footfall.functions.times import month_index
from footfall.operators.frames import create_local_df, union_all
from footfall.scratch import new_scratch_path
from footfall.sources.layer import Layer
from footfall.sources.schemas import RAW_TABLES, SESSIONS, RawTable
from footfall.sources.tables import RawTables

log = logging.getLogger(__name__)


def check_raw_layer(spark: SparkSession, raw: str, strict: bool = False) -> DataFrame:
    """Report each table's row count, duplicate primary keys and null count per id column.

    All checks run even if some fail. Failures have ``passed`` set to false and are logged. With
    ``strict``, they raise ``CheckFailed`` instead, so a scheduler can stop before the build.
    """
    raw_tables = RawTables(spark, raw)
    report = union_all(_check_table(raw_tables[table], table) for table in RAW_TABLES)
    results = report.collect()
    failed_checks = [check for check in results if check.passed is False]
    if failed_checks:
        details = (
            f"{c.table_name}.{c.column_name}: {c.observed} {c.check_name}"
            for c in failed_checks
        )
        message = f"{len(failed_checks)} raw checks failed ({'; '.join(details)})"
        if strict:
            raise CheckFailed(message)
        log.warning(message)
    return create_local_df(spark, results, report.schema)


def dq_null_profile(spark: SparkSession, raw: str) -> DataFrame:
    """Return the null count and percentage for every column, scanning each raw table once."""
    raw_tables = RawTables(spark, raw)

    def profile_table(table: RawTable) -> DataFrame:
        null_counts = named_columns(
            **{column: f"count_if({column} IS NULL)" for column in table.columns}
        )
        table_stats = named_columns(
            table_name=literal(table.name), row_count="count(*)"
        )
        totals = raw_tables[table].agg(*table_stats, *null_counts)
        return totals.unpivot(
            ["table_name", "row_count"], None, "column_name", "null_rows"
        )

    null_pct = named_columns(null_pct=rounded_percent("null_rows", "row_count"))
    return union_all(map(profile_table, RAW_TABLES)).select(
        "table_name", "column_name", "row_count", "null_rows", *null_pct
    )


def dq_expected_nulls(spark: SparkSession, raw: str) -> DataFrame:
    """Report the share of sessions with a null campaign, which is expected for unpaid traffic."""
    null_count_expr = "count_if(utm_campaign IS NULL)"
    return RawTables(spark, raw)[SESSIONS].agg(
        *named_columns(
            total_sessions="count(*)",
            sessions_with_campaign="count(utm_campaign)",
            sessions_without_campaign=null_count_expr,
            pct_no_campaign=rounded_percent(null_count_expr, "count(*)"),
        )
    )


def dq_date_range(spark: SparkSession, raw: str) -> DataFrame:
    """Return each table's timestamp range and the number of month boundaries it crosses."""
    raw_tables = RawTables(spark, raw)
    range_columns = named_columns(
        earliest_date="min(created_at)",
        latest_date="max(created_at)",
        months_covered=f"{month_index('max(created_at)')} - {month_index('min(created_at)')}",
    )
    return union_all(
        raw_tables[table].agg(
            *named_columns(table_name=literal(table.name)), *range_columns
        )
        for table in RAW_TABLES
    )


def dq_preview(
    spark: SparkSession, raw: str, target: str | None = None, rows: int = 5
) -> DataFrame:
    """Write each table's first ``rows`` full records by key and return their ids and timestamps."""
    raw_tables = RawTables(spark, raw)
    preview_layer = Layer(spark, target or new_scratch_path(spark, "previews"))
    require_separate_paths(raw_tables.layer.uri, preview_layer.uri)
    preview_layer.replace_all(
        {t.name: raw_tables[t].orderBy(t.key).limit(rows) for t in RAW_TABLES}
    )
    preview_layer.publish()
    preview_records = union_all(
        preview_layer.read(table.name).select(
            named_columns(
                table_name=literal(table.name),
                record_id=table.key,
                created_at="created_at",
            )
        )
        for table in RAW_TABLES
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY table_name ORDER BY record_id) AS row_no"
    )
    return preview_records.selectExpr(
        "table_name", row_number_expr, "record_id", "created_at"
    )


def _check_table(rows: DataFrame, table: RawTable) -> DataFrame:
    """Compute all checks for one table in a single scan."""
    id_columns = [column for column in table.columns if column.endswith("_id")]
    checks = [
        ("row_count", "*", "sum(copies)"),
        ("duplicate_keys", table.key, "count_if(copies > 1)"),
        *(("null_keys", column, f"sum(null_{column})") for column in id_columns),
    ]
    stack_args = ", ".join(
        f"'{check_name}', '{column}', coalesce({agg_expr}, 0)"
        for check_name, column, agg_expr in checks
    )
    return (
        rows.groupBy(table.key)
        .agg(
            *named_columns(
                copies="count(*)",
                **{f"null_{c}": f"count_if({c} IS NULL)" for c in id_columns},
            )
        )
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            f"stack({len(checks)}, {stack_args}) AS (check_name, column_name, observed)",
        )
        .selectExpr("*", "if(check_name = 'row_count', NULL, observed = 0) AS passed")
    )
