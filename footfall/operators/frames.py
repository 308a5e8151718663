"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.functions.columns import literal, named_columns

MAX_BROADCAST_KEYS = 1 << 22


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few Python rows, such as a lookup table or control totals.

    Spark knows the size of a local relation and reads it without starting a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """Deduplicate on the primary key (the first column), dropping rows with a null key.

    Forced reloads produce exact duplicates, so any one can be kept. Grouping by the key alone lets
    Spark prune unused columns, drop duplicates before the shuffle and reuse that shuffle for a
    join on the key. Filters on other columns are not pushed down, so apply them first.
    """
    key = rows.columns[0]
    return rows.where(f"{key} IS NOT NULL").dropDuplicates([key])


def deduplicate_stored_table(
    rows: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate like ``deduplicate_by_key``, for a stored table whose columns are all needed.

    Only the keys and the duplicate rows are shuffled. If more than ``MAX_BROADCAST_KEYS`` keys have
    duplicates, all rows are shuffled. ``persist`` must keep the duplicate keys available for as
    long as the result is read.
    """
    key = rows.columns[0]
    rows = rows.where(f"{key} IS NOT NULL")
    duplicate_keys = persist(rows.groupBy(key).count().where("count > 1").select(key))
    if duplicate_keys.count() > MAX_BROADCAST_KEYS:
        return deduplicate_by_key(rows)
    duplicates = rows.join(F.broadcast(duplicate_keys), key, "left_semi")
    return rows.join(F.broadcast(duplicate_keys), key, "left_anti").unionByName(
        deduplicate_by_key(duplicates)
    )


def rank_top_n(
    rows: DataFrame, order_by: Sequence[Column | str], count: int, rank_col: str
) -> DataFrame:
    """Return the top ``count`` rows with a leading 1-based rank column, without a full sort."""
    rank = F.row_number().over(Window.orderBy(*order_by)).alias(rank_col)
    return rows.orderBy(*order_by).limit(count).select(rank, "*")


def get_smallest_distinct_values(rows: DataFrame, column: str, count: int) -> list:
    """Return a column's ``count`` smallest distinct non-null values, avoiding a full shuffle.

    Hash bucket minima are distinct, so the ``count``-th smallest is an upper bound on the result.
    """
    values = rows.selectExpr(f"{column} AS value").dropna()
    buckets = values.groupBy(F.expr(f"pmod(xxhash64(value), {64 * count + 1})"))
    minima = (
        buckets.agg(*named_columns(value="min(value)")).orderBy("value").take(count)
    )
    if minima and len(minima) == count:
        values = values.where(F.col("value") <= minima[-1].value)
    return [value for (value,) in values.distinct().orderBy("value").take(count)]


def combine_single_row_dfs(dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row, without a cross join."""
    unioned_df = union_all(dfs, fill_missing=True)
    return unioned_df.selectExpr(
        *(f"max({name}) AS {name}" for name in unioned_df.columns)
    )


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each DataFrame."""
    return union_all(
        df.agg(*named_columns(table_name=literal(name), row_count="count(*)"))
        for name, df in tables.items()
    )
