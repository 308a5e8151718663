"""Check uploaded files for problems that positional CSV parsing cannot detect."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import literal, sql_literals, named_columns
from footfall.operators.frames import union_all
from footfall.sources.csv_lines import (
    IS_EXPORT_FILE,
    good_rows,
    parse_lines,
    strip_trailing_cr,
)
from footfall.sources.schemas import RAW_TABLES, RawTable
from footfall.sources.tables import read_landing

_LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def csv_header_check(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per position where a file's header differs from its table's schema.

    Case, quotes, padding and a byte-order mark are ignored. If the column counts differ, the
    missing names are null. This catches swapped text columns, which would load without error.
    """
    schema_map_args = ", ".join(
        f"{literal(table.file_name)}, array({sql_literals(table.columns)})"
        for table in RAW_TABLES
    )
    header_expr = f"regexp_replace({strip_trailing_cr('line_text')}, r'{_LEADING_BYTE_ORDER_MARK}', '')"
    return (
        read_landing(spark, landing)
        .filter(f"line_no = 1 AND {IS_EXPORT_FILE}")
        .select(
            "*",
            *named_columns(
                expected=f"map({schema_map_args})[file_name]",
                found=f"split({header_expr}, ',')",
            ),
        )
        .selectExpr("*", "posexplode(arrays_zip(expected, found)) AS (place, field)")
        .selectExpr(
            "upload_id",
            "file_name",
            "place + 1 AS field_no",
            "field.expected AS expected_name",
            """lower(trim(replace(field.found, '"'))) AS found_name""",
        )
        .filter("NOT expected_name <=> found_name")
    )


def dq_upload_conflicts(spark: SparkSession, landing: str) -> DataFrame:
    """Report columns where valid records with the same id conflict, and count the affected ids.

    Reports assume rows sharing an id are exact duplicates. If overlapping exports correct earlier
    values, the uploads should be upserted by id rather than appended.
    """
    lines = read_landing(spark, landing)
    return union_all(_count_key_conflicts(lines, table) for table in RAW_TABLES).filter(
        "changed_ids > 0"
    )


def _count_key_conflicts(lines: DataFrame, table: RawTable) -> DataFrame:
    primary_key, *value_columns = table.columns
    conflict_exprs = {
        column: f"min({column}) != max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1"
        for column in value_columns
    }
    return (
        good_rows(parse_lines(lines, table), table)
        .groupBy(primary_key)
        .agg(*named_columns(lines=f"count({primary_key})", **conflict_exprs))
        .filter("lines > 1")
        .agg(
            *named_columns(
                repeated_ids="count(*)",
                **{name: f"count_if({name})" for name in value_columns},
            )
        )
        .unpivot("repeated_ids", value_columns, "column_name", "changed_ids")
        .selectExpr(
            f"{literal(table.file_name)} AS file_name",
            "column_name",
            "repeated_ids",
            "changed_ids",
        )
    )
