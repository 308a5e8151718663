"""Full reloads of the raw layer from uploaded CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import require_equal
from footfall.functions.columns import case_when, literal, named_columns
from footfall.operators.frames import count_rows_by_table, union_all
from footfall.scratch import new_scratch_path
from footfall.sources.csv_lines import (
    IS_EXPORT_FILE,
    QUARANTINE,
    good_rows,
    latest_rows,
    parsed_uploads,
    split_valid_and_quarantined,
)
from footfall.sources.layer import Layer
from footfall.sources.schemas import RAW_TABLES
from footfall.sources.tables import read_landing

log = logging.getLogger(__name__)

LOAD_REPORT = "load_report"
FIRST_BAD_LINE = "first_bad_line"

_FILE_KEY = ["upload_id", "file_name"]
_MAX_LOGGED_FILES = 5


def load_raw(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Overwrite the six raw tables with the uploads and return a per-file load report.

    A file with any invalid line is aborted and loads no rows. The stored ``load_report`` table also
    records the line number, text and error reason of each aborted file's first invalid line.

    All other files are loaded in full. With ``latest_only``, only the latest line for each id is
    kept, which is useful for exports that correct earlier values.
    """
    layer = Layer(spark, target or new_scratch_path(spark, "raw"))
    write_raw_tables(read_landing(spark, landing), layer, latest_only)
    layer.publish()
    return layer.read(LOAD_REPORT).drop(FIRST_BAD_LINE)


def write_raw_tables(
    lines_df: DataFrame, layer: Layer, latest_only: bool = False
) -> None:
    """Write the load report, then the rows from all files that passed validation."""
    select_rows = latest_rows if latest_only else good_rows
    with parsed_uploads(lines_df) as parsed_df:
        layer.replace(LOAD_REPORT, _build_load_report(lines_df, parsed_df))
        aborted_df = layer.read(LOAD_REPORT).filter("status = 'aborted'")
        valid_df = parsed_df.join(aborted_df.select(_FILE_KEY), _FILE_KEY, "left_anti")
        layer.replace_all(
            {table.name: select_rows(valid_df, table) for table in RAW_TABLES}
        )
    _log_aborted_files(aborted_df)


def csv_quarantine(
    spark: SparkSession, landing: str, target: str | None = None
) -> DataFrame:
    """Overwrite the six raw tables with all valid lines; quarantine and return the invalid ones."""
    lines_df = read_landing(spark, landing)
    layer = Layer(spark, target or new_scratch_path(spark, "raw"))
    with parsed_uploads(lines_df) as parsed_df:
        tables = split_valid_and_quarantined(parsed_df)
        layer.replace_all(tables)

    tables_to_count = {name: layer.read(name) for name in tables}
    tables_to_count["data_lines"] = lines_df.filter(
        f"{IS_EXPORT_FILE} AND line_no != 1"
    )
    row_counts = dict(count_rows_by_table(tables_to_count).collect())
    data_line_count = row_counts.pop("data_lines")
    require_equal(
        "Loaded and quarantined lines", sum(row_counts.values()), data_line_count
    )
    layer.publish()
    return layer.read(QUARANTINE)


def _build_load_report(lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return line counts, status and the first invalid line per uploaded file of a known table."""
    columns = sorted({column for table in RAW_TABLES for column in table.columns})
    non_null_count = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
    column_count = case_when(
        (f"file_name = {literal(t.file_name)}", len(t.columns)) for t in RAW_TABLES
    )
    is_valid = "count(reason) = 0"
    aggregates = named_columns(
        data_lines="count_if(line_no != 1)",
        bad_lines="count(reason)",
        status=f"if({is_valid}, 'loaded', 'aborted')",
        rows_loaded=f"if({is_valid}, count_if(line_no != 1), 0)",
        null_values=f"if({is_valid}, count_if(line_no != 1) * {column_count} - sum({non_null_count}), 0)",
    )
    headers_df = lines_df.filter(f"{IS_EXPORT_FILE} AND line_no = 1")
    file_stats_df = (
        union_all([parsed_df, headers_df], fill_missing=True)
        .groupBy(_FILE_KEY)
        .agg(*aggregates)
    )
    first_error_agg = named_columns(
        **{FIRST_BAD_LINE: "min(struct(line_no, reason, bad_column, line_text))"}
    )
    errors_df = (
        parsed_df.filter("reason IS NOT NULL").groupBy(_FILE_KEY).agg(*first_error_agg)
    )
    return file_stats_df.join(errors_df, _FILE_KEY, "left")


def _log_aborted_files(aborted_df: DataFrame) -> None:
    latest_df = aborted_df.orderBy(_FILE_KEY, ascending=False).limit(_MAX_LOGGED_FILES)
    error_columns = (f"{FIRST_BAD_LINE}.{field}" for field in ("line_no", "reason"))
    for row in latest_df.selectExpr(*_FILE_KEY, *error_columns).collect():
        log.warning("Upload %d, %s: aborted at line %d (%s); see %s", *row, LOAD_REPORT)
