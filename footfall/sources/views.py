"""Register published tables as temporary views and track each view's source location."""

import json
from collections.abc import Callable, Mapping
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

# Temp views are shared across the SparkSession. Hold this lock so no other thread replaces them.
VIEW_REGISTRY_LOCK = RLock()

_REGISTERED_VIEWS_SETTING = "spark.footfall.views"


def show(
    spark: SparkSession, location: str, tables: Mapping[str, DataFrame], prefix: str
) -> None:
    """Create or replace a temporary view for each table and record its source location."""
    with VIEW_REGISTRY_LOCK:
        registry = _get_registered_views(spark)
        for name, df in tables.items():
            df.createOrReplaceTempView(f"{prefix}{name}")
            registry[f"{prefix}{name}"] = [location, name]
        spark.conf.set(_REGISTERED_VIEWS_SETTING, json.dumps(registry))


def refresh(
    spark: SparkSession, location: str, read_table: Callable[[str], DataFrame]
) -> None:
    """Recreate the views registered for a location from its newly published tables."""
    with VIEW_REGISTRY_LOCK:
        for view_name, (view_location, table_name) in _get_registered_views(
            spark
        ).items():
            if view_location == location:
                read_table(table_name).createOrReplaceTempView(view_name)


def _get_registered_views(spark: SparkSession) -> dict[str, list[str]]:
    return json.loads(spark.conf.get(_REGISTERED_VIEWS_SETTING, "{}"))
