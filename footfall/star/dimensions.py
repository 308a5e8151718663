"""Dimension tables for the star schema and lookup tables for the report model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import labels
from footfall.functions.columns import literal, named_columns
from footfall.functions.times import date_key
from footfall.operators.frames import create_local_df
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.schemas import PRODUCTS
from footfall.sources.tables import RawTables


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one ``full_date`` per day from start to end inclusive, without reading a table."""
    offsets_df = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets_df.selectExpr(f"date_add({literal(start)}, int(id)) AS full_date")


def build_date_dimension(
    spark: SparkSession, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the date dimension, one row per day of the shop's calendar. Weeks start on Monday."""
    return build_date_spine(spark, rules.calendar_start, rules.calendar_end).select(
        named_columns(
            date_key=date_key("full_date"),
            full_date="full_date",
            year="year(full_date)",
            quarter="quarter(full_date)",
            month_number="month(full_date)",
            month_name="monthname(full_date)",
            day_number="day(full_date)",
            day_name="dayname(full_date)",
            day_sort_order="weekday(full_date) + 1",
            is_weekend="weekday(full_date) >= 5",
        )
    )


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension, one row per raw product row."""
    return products.selectExpr(
        "product_id", "product_name", "created_at AS product_created_at"
    )


def dim_product(spark: SparkSession, raw: str) -> DataFrame:
    """Build the product dimension from the raw tables at the given location."""
    return build_product_dimension(RawTables(spark, raw)[PRODUCTS])


def build_lookup_tables(
    spark: SparkSession, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build the label and sort order lookup tables for dashboards, keyed by table name.

    Reports apply the same rules as expressions to avoid joining these tables.
    """
    hours_df = spark.range(0, 24, numPartitions=1).selectExpr("int(id) AS session_hour")
    period_columns = named_columns(
        hour_period=labels.hour_period(rules),
        sort_order=labels.hour_period_order(rules),
    )
    stages = zip(rules.stages, [None, *rules.funnel_pages, None], strict=True)
    lookups = {
        "dim_hour": hours_df.select("session_hour", *period_columns),
        "session_legend": create_local_df(
            spark, rules.session_types, "is_repeat_session int, session_type string"
        ),
        "funnel_stages": create_local_df(
            spark,
            [(stage_order, *stage) for stage_order, stage in enumerate(stages, 1)],
            "stage_order int, stage string, page_type string",
        ),
        "lander_stages": create_local_df(
            spark,
            [
                (sort_order, *page)
                for sort_order, page in enumerate(rules.entry_pages, 1)
            ],
            "sort_order int, landing_url string, entry_page string",
        ),
    }
    return {name: df.coalesce(1) for name, df in lookups.items()}
