"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's shared checkpoint folder."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back to truncate its lineage.

    Unlike a checkpoint, the written table gives later joins size statistics and column pruning.
    The files are not cleaned up, because a lazily evaluated result may still read them.
    """
    return _write_and_reload(frame, new_scratch_path(frame.sparkSession, prefix))


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame temporarily, deleting its files when the context exits."""
    spark = frame.sparkSession
    with Folder(spark, _get_shared_folder(spark)).temporary_child() as temp_folder:
        yield _write_and_reload(frame, f"{temp_folder}/rows")


@contextmanager
def stages() -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames, keeping them all until the context exits."""
    with ExitStack() as stack:
        yield lambda frame: stack.enter_context(staged(frame))


@contextmanager
def passes() -> Iterator[Materializer]:
    """Yield a function that materializes an iteration's result, then deletes the previous one."""
    with ExitStack() as stack:

        def materialize_iteration(frame: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(staged(frame))

        yield materialize_iteration


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that the cluster shares."
        )
    return (checkpoint_dir or _get_local_temp_folder()).rstrip("/")


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="footfall-")
