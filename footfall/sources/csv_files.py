"""Ingest a folder of CSV files into the landing table that the load jobs read."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import literal, named_columns
from footfall.operators.lookups import build_id_range_filter
from footfall.scratch import new_scratch_path
from footfall.sources.folder import Folder
from footfall.sources.layer import Layer
from footfall.sources.schemas import LANDING, LANDING_SCHEMA
from footfall.sources.tables import read_landing

STAGED_FILES = "staged_files"

_UPLOAD_ID = "coalesce(try_cast(split_part(_metadata.file_path, '/', -2) AS bigint), 0)"
_BYTE_ORDER_MARK = literal("\N{BYTE ORDER MARK}")


def read_upload_files(spark: SparkSession, uploads: str) -> DataFrame:
    """Read all files in ``<uploads>/<upload number>/`` or ``<uploads>`` itself as numbered lines.

    A file's upload id is its parent folder's name if numeric, otherwise 0. Large files are read in
    parallel splits. One scan counts the lines per split, and a second uses those counts as offsets
    to number the lines within each split, so no file has to pass through a single task.

    Only LF ends a line; all other characters are preserved. Spark's reader strips the byte-order
    mark (BOM), so it is restored when the lines total three bytes less than the file size.
    """
    lines_df = spark.read.text(uploads, lineSep="\n", recursiveFileLookup=True).select(
        named_columns(
            upload_id=_UPLOAD_ID,
            file_name="_metadata.file_name",
            file="_metadata.file_path",
            file_size="_metadata.file_size",
            split="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            line_text="value",
        )
    )
    order_by = "ORDER BY upload_id, file, split"
    split_aggs = named_columns(
        lines="count(*)",
        last_place="max(place)",
        read="sum(octet_length(line_text) + 1)",
    )
    split_offsets_df = (
        lines_df.groupBy("upload_id", "file", "file_size", "split")
        .agg(*split_aggs)
        .selectExpr(
            "file",
            "split",
            f"sum(lines) OVER ({order_by}) - last_place AS to_line_id",
            f"sum(lines) OVER (PARTITION BY file {order_by}) - last_place AS to_line_no",
            # A final line without a trailing LF is overcounted by one byte.
            "file_size - sum(read) OVER (PARTITION BY file) IN (2, 3) AS has_mark",
        )
    )
    return lines_df.join(split_offsets_df, ["file", "split"]).selectExpr(
        "place + to_line_id AS line_id",
        "upload_id",
        "file_name",
        "place + to_line_no AS line_no",
        f"if(has_mark AND place + to_line_no = 1, {_BYTE_ORDER_MARK} || line_text, line_text)"
        " AS line_text",
    )


def stage_uploads(
    spark: SparkSession, uploads: str, target: str | None = None
) -> DataFrame:
    """Overwrite the landing table with the lines of the uploaded files and return a file summary.

    The summary has the ``lines`` and ``bytes`` of each non-empty file and is stored as
    ``staged_files``. The source files are not modified.
    """
    layer = Layer(spark, target or new_scratch_path(spark, "landing"))
    layer.replace(LANDING, read_upload_files(spark, uploads))
    file_stats_df = _files(layer.read(LANDING)).join(
        _list_file_sizes(spark, uploads), ["upload_id", "file_name"]
    )
    layer.replace(STAGED_FILES, file_stats_df)
    layer.publish()
    return layer.read(STAGED_FILES)


def append_uploads(
    spark: SparkSession, uploads: str, target: str | None = None
) -> DataFrame:
    """Append the lines of new files to the landing folder that ``stream_load_raw`` streams from.

    Lines that are already staged are skipped, so an interrupted run is safe to retry. To avoid
    rereading earlier uploads, pass only the new upload's folder. Returns all staged files.
    """
    folder = Folder(spark, target or new_scratch_path(spark, "landing"))
    lines_df = read_upload_files(spark, uploads)
    if folder.matches(f"{LANDING}.parquet"):
        staged_df = read_landing(spark, folder.location)
        (max_line_id,) = staged_df.selectExpr("coalesce(max(line_id), 0)").first()
        candidates_df = staged_df.filter(build_id_range_filter(lines_df, "upload_id"))
        lines_df = lines_df.join(
            candidates_df, ["upload_id", "file_name", "line_no"], "left_anti"
        )
        lines_df = lines_df.withColumn("line_id", lines_df["line_id"] + max_line_id)
    lines_df.select(LANDING_SCHEMA.names).write.parquet(
        folder.path(f"{LANDING}.parquet"), "append"
    )
    return _files(read_landing(spark, folder.location))


def _files(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("upload_id", "file_name").agg(
        *named_columns(lines="count(*)")
    )


def _list_file_sizes(spark: SparkSession, uploads: str) -> DataFrame:
    """Return the size in ``bytes`` of each uploaded file without reading its contents."""
    files_df = spark.read.load(uploads, "binaryFile", recursiveFileLookup=True)
    key_columns = named_columns(upload_id=_UPLOAD_ID, file_name="_metadata.file_name")
    sizes_df = files_df.select(*key_columns, "length")
    return sizes_df.groupBy("upload_id", "file_name").agg(
        *named_columns(bytes="sum(length)")
    )
