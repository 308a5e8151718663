"""Shared Spark helpers for document ids, staging intermediate results and batched text UDFs."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from footfall.llm.arrays import slice_by_weight
from footfall.scratch import staged

Store = Callable[[DataFrame], DataFrame]

# Tasks process texts in chunks of this size so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
ROW_BYTES = 64

_STEP_SPARK_CONF = {
    # Materialized results survive executor loss, so their shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # An executor holds several off-heap copies of each batch, and idle workers retain theirs.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame to shared storage for use within the block.

    On exit, the staged tables are deleted and the session config is restored.
    """
    with ExitStack() as stack:
        for key, value in _STEP_SPARK_CONF.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
        yield lambda df: stack.enter_context(staged(df))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``. All rows with a null id are kept.

    Rows sharing an id are treated as copies or versions of one document, and the row whose text
    sorts last is kept. Texts are shuffled only if an id-only check finds duplicates.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if not docs_with_id.groupBy("doc_id").count().where("count > 1").count():
        return docs
    row = F.struct("*")
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))


def sample_ids(ids: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, uniform sample of up to ``limit`` distinct rows with a ``doc_id``."""
    distinct_ids = ids.where("doc_id IS NOT NULL").distinct()
    return distinct_ids.orderBy(F.xxhash64("doc_id"), *ids.columns).limit(limit)


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each sampled row to its document's text. The sample is bounded, so it is broadcast."""
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one separator per text."""
    return docs.selectExpr("sum(coalesce(octet_length(text), 0) + 1L)").first()[0] or 0


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.expr(f"binary(coalesce(string(`{column}`), ''))")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    temp_col = temp_column_name()
    return flatten_struct(df.withColumn(temp_col, struct), temp_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting columns with the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left-join ``findings`` on ``doc_id`` as a struct; return the result and the struct's name."""
    join_key = temp_column_name()
    struct_col = temp_column_name()
    packed = findings.select(
        F.col("doc_id").alias(join_key), F.struct("*").alias(struct_col)
    )
    return (
        docs.join(packed, F.col("doc_id") == F.col(join_key), "left").drop(join_key),
        struct_col,
    )


def iter_text_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield binary texts in chunks of about ``limit`` bytes, as (row slice, array of ``bytes``)."""
    for row_slice in slice_by_weight(
        pc.binary_length(texts).to_numpy() + ROW_BYTES, limit
    ):
        yield row_slice, texts[row_slice].to_numpy(zero_copy_only=False)


def per_text(
    func: Callable[..., Sequence], schema_ddl: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns a struct with the schema ``schema_ddl``.

    ``func`` receives a chunk of binary texts, followed by the corresponding rows of any additional
    columns as Arrow arrays. It must return one sequence per field.
    """
    spark_type = DataType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(spark_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for row_slice, texts in iter_text_chunks(columns[0], limit):
            results = func(texts, *(column[row_slice] for column in columns[1:]))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, spark_type).asNondeterministic()
