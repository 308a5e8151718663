"""Full rebuild of the star schema from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import require_equal, require_separate_paths
from footfall.quality.star import compute_control_totals
from footfall.rules import DEFAULT_RULES, Rules
from footfall.scratch import new_scratch_path
from footfall.session import run_concurrently
from footfall.sources.layer import Layer
from footfall.sources.tables import RawTables
from footfall.star.model import (
    FACT_PAGEVIEWS,
    FACT_SESSIONS,
    RAW_SOURCE_BY_TABLE,
    STAR_TABLES,
    Star,
)

DAY_PARTITION_COLUMNS = {
    FACT_SESSIONS: ["session_date"],
    FACT_PAGEVIEWS: ["pageview_date_key"],
}


def build_star(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    partition_by_day: bool = False,
) -> DataFrame:
    """Rebuild the two dimension and five fact tables, and return control totals for the output.

    ``partition_by_day`` partitions sessions and pageviews by day, so date filters skip most files
    from other days. It adds a shuffle and is worthwhile once a day's rows fill whole files.
    """
    raw_tables = RawTables(spark, raw)
    layer = Layer(spark, target or new_scratch_path(spark, "star"))
    require_separate_paths(raw_tables.layer.uri, layer.uri)
    write_star_tables(raw_tables, layer, rules, partition_by_day)
    layer.publish(rules=rules.to_json())
    return compute_control_totals(Star(layer.read, rules))


def write_star_tables(
    raw: RawTables,
    layer: Layer,
    rules: Rules = DEFAULT_RULES,
    partition_by_day: bool = False,
) -> None:
    """Write the seven star tables and reconcile row counts against their raw source tables."""
    spark = layer.spark
    star = Star.from_raw(spark, raw, rules)

    def write_table(name: str) -> None:
        df = star.numbered_pageviews() if name == FACT_PAGEVIEWS else star.table(name)
        layer.replace(
            name, df, DAY_PARTITION_COLUMNS.get(name, ()) if partition_by_day else ()
        )
        if name in RAW_SOURCE_BY_TABLE:
            require_equal(
                f"Rows of {name}",
                layer.read(name).count(),
                raw[RAW_SOURCE_BY_TABLE[name]].count(),
            )

    run_concurrently(spark, write_table, STAR_TABLES)
