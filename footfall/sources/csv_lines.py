"""Parse the lines of uploaded CSV files into typed rows.

Spark's CSV reader supports one null token, tolerates malformed quotes and accepts ``1e3`` or
``2015-1-1``. The exports need five null tokens and a validation result per line, so lines are split
and validated with built-in string functions instead. Parsing needs no shuffle and no Python UDFs.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from footfall.functions.columns import case_when, literal, sql_literals, named_columns
from footfall.operators.frames import union_all
from footfall.scratch import stages
from footfall.session import run_concurrently
from footfall.sources import schemas
from footfall.sources.schemas import LANDING_SCHEMA, RAW_TABLES, RawTable
from footfall.sources.tables import read_landing

QUARANTINE = "quarantine"
IS_EXPORT_FILE = (
    f"file_name IN ({sql_literals(table.file_name for table in RAW_TABLES)})"
)

# Field values treated as null in every column.
NULL_TOKENS = ("NULL", "null", "N/A", "NaN", "")

# Required format for each data type. The subsequent cast checks that the value is in range.
_PATTERNS_BY_TYPE = {
    schemas.ID: r"-?[0-9]+",
    schemas.INT: r"-?[0-9]+",
    schemas.USD: r"-?[0-9]+(?:\.[0-9]+)?",
    schemas.TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Matches one quoted or unquoted field and its trailing comma. If neither form matches, the last
# alternative consumes the rest of the line with an empty capture, which signals malformed quoting.
_QUOTED_FIELD_PATTERN = r'( *+(?:"(?:[^"]++|"")*+" *+|(?!")[^,]*+),)|[\s\S]+'

_LINE_COLUMNS = LANDING_SCHEMA.fieldNames()


def strip_trailing_cr(text: str) -> str:
    """Build a SQL expression that strips one trailing carriage return from ``text``."""
    return rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"


def parse_lines(
    lines: DataFrame, table: RawTable, require_key: bool = False
) -> DataFrame:
    """Parse each data line of the table's files into typed values and a validation result.

    ``reason`` is null for a valid line, otherwise ``quoting``, ``field_count`` or ``bad_value``.
    For ``bad_value``, ``bad_column`` names the first invalid column. Fields map to columns by
    position. With ``require_key``, an otherwise valid line without a key gets reason ``null_key``.
    """
    fields = table.schema.fields
    text_exprs = {
        f"{field.name}_text": _field_text_expr(index, table)
        for index, field in enumerate(fields)
    }
    structure_checks = [(f"size(fields) != {len(fields)}", "field_count")]
    if table.quoted:
        structure_checks.insert(0, ("element_at(fields, -1) = ''", "quoting"))
    bad_column_expr = case_when(
        (
            f"fault IS NULL AND {field.name} IS NULL AND NOT {_is_null_token(field)}",
            field.name,
        )
        for field in fields
        if field.dataType in _PATTERNS_BY_TYPE
    )
    reason_expr = "if(bad_column IS NULL, fault, 'bad_value')"
    if require_key:
        reason_expr = (
            f"coalesce({reason_expr}, if({table.key} IS NULL, 'null_key', NULL))"
        )
    return (
        lines.filter(f"file_name = {literal(table.file_name)} AND line_no != 1")
        .withColumn("fields", _split_fields(table))
        .select("*", *named_columns(fault=case_when(structure_checks), **text_exprs))
        .select(
            "*",
            *named_columns(**{field.name: _cast_field_expr(field) for field in fields}),
        )
        .selectExpr("*", f"{bad_column_expr} AS bad_column")
        # The single-element explode blocks predicate pushdown on the reason column. A pushed-down
        # filter would split the line again for every field that it references.
        .selectExpr(
            *_LINE_COLUMNS,
            *table.columns,
            f"explode(array({reason_expr})) AS reason",
            "bad_column",
        )
    )


@contextmanager
def parsed_uploads(lines: DataFrame, require_key: bool = False) -> Iterator[DataFrame]:
    """Yield the union of ``parse_lines`` for all six tables, materialized to avoid reparsing.

    Columns belonging to other tables are null, and only invalid lines keep their text. Each table
    is materialized separately with a literal ``file_name``, so filtering on it prunes the others.
    """
    with stages() as materialize:

        def parse_table(table: RawTable) -> DataFrame:
            parsed = parse_lines(lines, table, require_key).drop("file_name")
            parsed = parsed.withColumn(
                "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
            )
            return materialize(parsed).withColumn("file_name", F.lit(table.file_name))

        yield union_all(
            run_concurrently(lines.sparkSession, parse_table, RAW_TABLES),
            fill_missing=True,
        )


def good_rows(parsed: DataFrame, table: RawTable, *line_columns: str) -> DataFrame:
    """Return a table's valid rows, with the given landing columns before the typed columns."""
    is_valid = f"file_name = {literal(table.file_name)} AND reason IS NULL"
    return parsed.filter(is_valid).selectExpr(*line_columns, *table.columns)


def latest_rows(parsed: DataFrame, table: RawTable, *line_columns: str) -> DataFrame:
    """Return the latest valid row per key, with the given landing columns after the typed columns.

    Rows with a null key are excluded.
    """
    struct_fields = ", ".join([*table.columns, *line_columns])
    return (
        good_rows(parsed, table, *dict.fromkeys(["line_id", *line_columns]))
        .filter(f"{table.key} IS NOT NULL")
        .groupBy(table.key)
        .agg(*named_columns(latest=f"max_by(struct({struct_fields}), line_id)"))
        .select("latest.*")
    )


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original text and rejection reason."""
    return parsed.filter("reason IS NOT NULL").selectExpr(
        *_LINE_COLUMNS, "reason", "bad_column"
    )


def split_valid_and_quarantined(parsed: DataFrame) -> dict[str, DataFrame]:
    """Return the valid rows keyed by raw table name, and all invalid lines under ``quarantine``."""
    tables = {table.name: good_rows(parsed, table) for table in RAW_TABLES}
    return {**tables, QUARANTINE: get_invalid_lines(parsed)}


def scan_uploads(spark: SparkSession, landing: str, table: RawTable) -> DataFrame:
    """Return one typed row, with its ``line_id``, per valid line across all uploads of a table."""
    return good_rows(parse_lines(read_landing(spark, landing), table), table, "line_id")


def csv_scan_crlf(spark: SparkSession, landing: str) -> DataFrame:
    """Parse uploaded sessions: CRLF line endings, trimmed fields, and quotes kept as data."""
    return scan_uploads(spark, landing, schemas.SESSIONS)


def csv_scan_lf_quoted(spark: SparkSession, landing: str) -> DataFrame:
    """Parse uploaded pageviews: LF line endings and optionally quoted fields."""
    return scan_uploads(spark, landing, schemas.PAGEVIEWS)


def csv_orders_typed(spark: SparkSession, landing: str) -> DataFrame:
    """Parse uploaded orders, rounding amounts to exact cents (half away from zero)."""
    return scan_uploads(spark, landing, schemas.ORDERS)


def _split_fields(table: RawTable) -> Column:
    if table.quoted:
        return F.expr(
            f"regexp_extract_all(concat(line_text, ','), {literal(_QUOTED_FIELD_PATTERN)})"
        )
    return F.expr("split(line_text, ',')")


def _field_text_expr(index: int, table: RawTable) -> str:
    field = f"get(fields, {index})"
    if not table.quoted:
        return f"trim({strip_trailing_cr(field) if index == len(table.columns) - 1 else field})"
    text = f"trim(TRAILING ', ' FROM ltrim({field}))"
    unquoted = f"""replace(substring({text}, 2, length({text}) - 2), '""', '"')"""
    return f"""if(startswith({text}, '"'), {unquoted}, {text})"""


def _is_null_token(field: StructField) -> str:
    return f"{field.name}_text IN ({sql_literals(NULL_TOKENS)})"


def _cast_field_expr(field: StructField) -> str:
    text = f"{field.name}_text"
    if field.dataType not in _PATTERNS_BY_TYPE:
        return f"if({_is_null_token(field)}, NULL, {text})"
    pattern = literal(rf"\A{_PATTERNS_BY_TYPE[field.dataType]}\z")
    return f"if({text} RLIKE {pattern}, try_cast({text} AS {field.dataType.simpleString()}), NULL)"
