"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to ``spark-submit`` and ``settings``.

    Using this session is optional: all jobs run in any session, regardless of its time zone.
    """
    defaults = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    builder = SparkSession.builder.appName("footfall")
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action per item concurrently, so small jobs use cores that large ones leave idle.

    The actions inherit the caller's job group and tags. Results are returned in input order.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
