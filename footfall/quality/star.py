"""Validate a stored or derived star schema before it is used for reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import literal, named_columns
from footfall.functions.numbers import cast_money, percent, rounded_percent
from footfall.operators.frames import (
    get_smallest_distinct_values,
    count_rows_by_table,
    combine_single_row_dfs,
    union_all,
)
from footfall.operators.skew import salted_join
from footfall.star import model
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE
from footfall.star.measures import HAS_DATE, Field
from footfall.star.model import STAR_TABLES, Star, StarSource, open_star
from footfall.star.semantic import query_measures

# The (date key, amount) expressions used for each star table's control totals.
_CONTROL_TOTAL_EXPRS = {
    model.DIM_DATE: ("date_key", "NULL"),
    model.DIM_PRODUCT: ("NULL", "NULL"),
    model.FACT_SESSIONS: ("session_date_key", "NULL"),
    model.FACT_PAGEVIEWS: ("pageview_date_key", "NULL"),
    model.FACT_ORDERS: ("order_date_key", "order_profit_usd"),
    model.FACT_ITEMS: ("order_item_date_key", "item_profit_usd"),
    model.FACT_REFUNDS: ("refund_date_key", "refund_amount_usd"),
}


def compute_control_totals(star: Star) -> DataFrame:
    """Return each star table's row count, distinct key count, date key range and USD total."""

    def compute_table_totals(table_name: str) -> DataFrame:
        df, (date_key_expr, amount_expr) = (
            star.table(table_name),
            _CONTROL_TOTAL_EXPRS[table_name],
        )
        return df.agg(
            *named_columns(
                table_name=literal(table_name),
                row_count="count(*)",
                distinct_ids=f"count(DISTINCT {df.columns[0]})",
                first_date_key=f"int(min({date_key_expr}))",
                last_date_key=f"int(max({date_key_expr}))",
                total_usd=cast_money(f"sum({amount_expr})"),
            )
        )

    return union_all(map(compute_table_totals, STAR_TABLES))


def validate_star(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return one row with date coverage, the first-pageview count and the overall conversion rate.

    The rate is computed from distinct ids, independently of the session rollup, to cross-check it.
    """
    star = open_star(spark, source)
    date_range = star.dates.agg(
        *named_columns(
            date_from="min(full_date)", date_to="max(full_date)", total_days="count(*)"
        )
    )
    # Safe to broadcast: the date dimension has one row per day regardless of fact table size.
    calendar_dates = F.broadcast(
        star.dates.selectExpr("full_date AS session_date", "true AS is_inside")
    )
    sessions = star.sessions.join(calendar_dates, "session_date", "left").groupBy(
        SESSION_ID
    )
    sessions = sessions.agg(*named_columns(is_outside="any(is_inside IS NULL)"))
    conversion_metrics = _compute_conversion_metrics(
        star, sessions, sessions_outside_calendar="count_if(is_outside)"
    )
    first_pageview_agg = named_columns(
        first_pageviews="count_if(is_first_pageview = 1)"
    )
    first_pageview_count = star.numbered_pageviews().agg(*first_pageview_agg)
    return combine_single_row_dfs(
        [date_range, conversion_metrics, first_pageview_count]
    ).selectExpr(
        *date_range.columns,
        "total_sessions",
        "sessions_outside_calendar",
        "first_pageviews",
        "total_orders",
        "conversion_rate_pct",
    )


def val_conversion_rate(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count distinct sessions and their distinct orders, with conversion rate to two decimals."""
    star = open_star(spark, source)
    return _compute_conversion_metrics(
        star, star.sessions.select(SESSION_ID).distinct()
    )


def val_star_counts(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the row count of each of the seven star tables."""
    star = open_star(spark, source)
    return count_rows_by_table({name: star.table(name) for name in sorted(STAR_TABLES)})


def val_source_distribution(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count session fact rows per traffic source, including duplicates, in descending order."""
    pct_of_total_expr = rounded_percent("session_count", "sum(session_count) OVER ()")
    return (
        open_star(spark, source)
        .sessions.groupBy(TRAFFIC_SOURCE)
        .agg(*named_columns(session_count="count(*)"))
        .select("*", *named_columns(pct_of_total=pct_of_total_expr))
        .orderBy("session_count", ascending=False)
    )


def val_page_order(
    spark: SparkSession, source: StarSource, sessions: int = 3
) -> DataFrame:
    """Return all pageviews for the lowest session ids, to spot-check page order manually."""
    star = open_star(spark, source)
    pageviews = star.numbered_pageviews(
        get_smallest_distinct_values(star.pageviews, SESSION_ID, sessions)
    )
    return pageviews.select(
        SESSION_ID, "pageview_url", "page_order", "is_first_pageview"
    )


def val_order_tracking(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count sessions with an order but no confirmation pageview, and vice versa, by month.

    Order-only sessions indicate pageviews lost in tracking. Confirmation-only sessions indicate
    orders missing from the export or visitors reopening the page. Both distort the final funnel
    step.
    """
    required_metrics = ("converted", "confirmed")
    order_only_expr = "count_if(converted AND NOT confirmed)"
    measures = {
        "converted_sessions": "converted_sessions",
        "confirmed_sessions": Field("count_if(confirmed)", required_metrics),
        "order_only_sessions": Field(order_only_expr, required_metrics),
        "confirmation_only_sessions": Field(
            "count_if(confirmed AND NOT converted)", required_metrics
        ),
        "untracked_pct": Field(
            percent(order_only_expr, "count_if(converted)"), required_metrics
        ),
    }
    return query_measures(
        open_star(spark, source), measures, by=["month_start"]
    ).filter(HAS_DATE)


def _compute_conversion_metrics(
    star: Star, sessions: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Compute conversion metrics and ``extra_aggs`` over ``sessions`` (one row per session)."""
    sessions = sessions.filter(f"{SESSION_ID} IS NOT NULL")
    orders = star.orders.select("order_id", SESSION_ID)
    orders = salted_join(orders, sessions.select(SESSION_ID), SESSION_ID, "inner")
    totals = combine_single_row_dfs(
        [
            sessions.agg(*named_columns(total_sessions="count(*)", **extra_aggs)),
            orders.agg(*named_columns(total_orders="count(DISTINCT order_id)")),
        ]
    )
    conversion_rate_expr = rounded_percent("total_orders", "total_sessions")
    return totals.select("*", *named_columns(conversion_rate_pct=conversion_rate_expr))
