"""Helpers for building small test tables and comparing results against DuckDB."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.sources.schemas import LANDING, LANDING_SCHEMA, RAW_TABLES

SCHEMAS = {LANDING: LANDING_SCHEMA} | {table.name: table.schema for table in RAW_TABLES}

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_shared_data_path(scale: str) -> str:
    """Return the path of the generated dataset for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def append_parquet_files(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Append one Parquet file to each named table. Columns omitted from a row are null."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        records = [
            r if isinstance(r, Mapping) else dict(zip(schema.names, r)) for r in rows
        ]
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), file)
    return str(data_dir)


def write_shop_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all seven input tables, leaving unspecified tables empty."""
    return append_parquet_files(data_dir, **(dict.fromkeys(SCHEMAS, ()) | tables))


def build_landing_rows(*files: tuple[int, str, Sequence[str]]) -> list[tuple]:
    """Build landing rows from (upload id, file name, lines) tuples, with the header line first."""
    rows = [
        (upload_id, file_name, line_no, text)
        for upload_id, file_name, lines in files
        for line_no, text in enumerate(lines, 1)
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, 1)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_query_plan(df: DataFrame) -> str:
    """Return ``explain("formatted")`` output without capturing stdout, which concurrent tests share."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Yield a list that records the plan of each DataFrame written to Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.collect()))


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    found = _sort_rows(map(tuple, found))
    expected = _sort_rows(map(tuple, expected))
    for row, expected_row in zip(found, expected):
        matches = (
            row == expected_row
            or len(row) == len(expected_row)
            and all(map(_is_close, row, expected_row))
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = (str(dtype).lower().replace(" ", "") for dtype in result.types)
        columns = list(
            zip(result.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))
        )
        assert df.dtypes == columns, f"found {df.dtypes}, expected {columns}"
        assert_same_rows(df.collect(), result.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
