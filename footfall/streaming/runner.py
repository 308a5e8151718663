"""Read tables as streams and write micro-batches to a layer exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.operators.frames import create_local_df, union_all
from footfall.scratch import new_scratch_path, staged
from footfall.sources.layer import RELEASES_DIR, Layer
from footfall.sources.schemas import LANDING, LANDING_SCHEMA, RawTable


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a stream.

    By default the stream processes the available files and stops. With ``every``, such as
    ``"1 minute"``, it runs until stopped. A micro-batch reads up to ``max_bytes``, or up to
    ``max_files`` files if that is set. A layer release is never split across batches.
    """

    every: str | None = None
    max_bytes: int = 64 * 2**30
    max_files: int | None = None


AVAILABLE_NOW = Pace()

ReadTable = Callable[[RawTable], DataFrame]
WriteBatch = Callable[[Layer, DataFrame], object]

_CONSUMED_RELEASE_KEY = "raw_release"


def run_raw_table_stream(
    spark: SparkSession,
    raw: str,
    build_query: Callable[[ReadTable], DataFrame],
    write_batch: WriteBatch,
    target: str | None,
    pace: Pace,
) -> Layer:
    """Call ``run_stream`` on the result of ``build_query`` over new raw rows with non-null keys.

    Rows arrive as files in ``<table>.parquet`` or as releases of a raw layer. For a layer, the
    stream watches the release files, and each batch reads the rows added between the last consumed
    release and the latest one. Rows that were never published, or were replaced before the stream
    reached them, are skipped. Rewritten rows are redelivered and appear as duplicates.
    """

    def read_from_files(table: RawTable) -> DataFrame:
        df = _read_file_stream(
            spark, f"{raw}/{{{table.name}.parquet}}", table.schema, pace
        )
        return df.filter(f"{table.key} IS NOT NULL")

    def process_batch(layer: Layer, input_df: DataFrame) -> None:
        # Stage the batch: Spark passes it as a plan that is fully recomputed on every use.
        with staged(input_df) as batch_df:
            df = batch_df.filter("release IS NULL").drop("release")
            consumed_release = layer.notes.get(_CONSUMED_RELEASE_KEY, 0)
            (latest_release,) = batch_df.selectExpr("coalesce(max(release), 0)").first()
            if latest_release > consumed_release:
                snapshots = Layer(spark, raw, consumed_release), Layer(
                    spark, raw, latest_release
                )
                df = df.unionByName(
                    build_query(partial(_read_between_releases, *snapshots))
                )
                layer.notes[_CONSUMED_RELEASE_KEY] = latest_release
            write_batch(layer, df)

    releases = spark.readStream.schema("release long").json(
        f"{raw}/{RELEASES_DIR}/*.json"
    )
    input_df = union_all([build_query(read_from_files), releases], fill_missing=True)
    return run_stream(input_df, process_batch, target, pace)


def read_landing_stream(spark: SparkSession, location: str, pace: Pace) -> DataFrame:
    """Stream uploaded lines from ``landing_lines.parquet``, a file or a growing directory."""
    if Layer(spark, location).release:
        raise ValueError(
            f"{location} is staged as a whole, so a stream would load its lines twice;"
            " fill another location with append_uploads"
        )
    # The braces make the path a glob: given a plain path, the file source only accepts directories.
    return _read_file_stream(
        spark, f"{location}/{{{LANDING}.parquet}}", LANDING_SCHEMA, pace
    )


def run_stream(
    stream_df: DataFrame,
    write_batch: WriteBatch,
    target: str | None,
    pace: Pace,
) -> Layer:
    """Write each micro-batch to the layer at ``target``, and return the layer when the stream ends.

    Each batch is published together with its id, which makes writes idempotent. If the job stops
    before Spark commits the batch to the checkpoint, the replay is detected by its id and skipped.
    """
    spark = stream_df.sparkSession
    target = target or new_scratch_path(spark, "stream")
    layer = Layer(spark, target)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if layer.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"The tables at {target} do not belong to the checkpoint there"
            )
        if layer.notes.get("batch_id") != batch_id:
            write_batch(layer, batch_df)
            layer.publish(stream_id=stream_id, batch_id=batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{target}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if "batch_id" not in layer.notes:
        # No files have arrived yet. Write an unpublished empty batch so callers get empty tables.
        write_batch(layer, create_local_df(spark, [], stream_df.schema))
    return layer


def _read_between_releases(earlier: Layer, later: Layer, table: RawTable) -> DataFrame:
    if table.name not in later.tables:
        return create_local_df(later.spark, [], table.schema)
    return later.read_since(table.name, earlier).filter(f"{table.key} IS NOT NULL")


def _read_file_stream(
    spark: SparkSession, path_glob: str, schema: StructType, pace: Pace
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if pace.max_files:
        return reader.option("maxFilesPerTrigger", pace.max_files).parquet(path_glob)
    return reader.option("maxBytesPerTrigger", pace.max_bytes).parquet(path_glob)
