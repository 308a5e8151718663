"""Traffic volume, acquisition and engagement reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.functions.numbers import percent
from footfall.star.facts import TRAFFIC_SOURCE
from footfall.star.measures import HAS_DATE
from footfall.star.model import StarSource, open_star
from footfall.star.semantic import query_measures, build_monthly_cards

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

TRAFFIC_CARDS = {
    "total_sessions": "sessions",
    "new_sessions": "new_sessions",
    "repeat_sessions": "repeat_sessions",
    "mobile_sessions": "mobile_sessions",
    "paid_search_pct": "paid_search_pct",
    "total_users": "users",
}


def kpi_traffic(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return one row of KPIs: total, new, repeat and mobile sessions, paid search share, users."""
    return query_measures(open_star(spark, source), TRAFFIC_CARDS)


def kpi_traffic_mom_py(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return monthly traffic KPIs with month-over-month and year-over-year comparisons."""
    return build_monthly_cards(open_star(spark, source), TRAFFIC_CARDS)


def sessions_by_device(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return session count and share by device type, including null."""
    devices_df = query_measures(
        open_star(spark, source), ["sessions"], by=["device_type"]
    )
    total_sessions = devices_df.select(F.sum("sessions")).scalar()
    return devices_df.withColumn(
        "share_pct", 100.0 * F.col("sessions") / total_sessions
    )


def sessions_by_source(spark: SparkSession, source: StarSource) -> DataFrame:
    """Rank traffic sources by session count. Ties share a rank."""
    sources_df = query_measures(
        open_star(spark, source), ["sessions"], by=[TRAFFIC_SOURCE]
    )
    return sources_df.selectExpr(
        "*", "rank() OVER (ORDER BY sessions DESC) AS volume_rank"
    )


def sessions_month_source(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count sessions by month and traffic source, excluding null dates."""
    return query_measures(
        open_star(spark, source), ["sessions"], by=["month_start", TRAFFIC_SOURCE]
    ).filter(HAS_DATE)


def sessions_month_type(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count new and repeat sessions by month, with each type's share of the monthly total."""
    monthly_df = query_measures(
        open_star(spark, source), ["sessions"], by=["month_start", "session_type"]
    )
    share_expr = percent("sessions", "sum(sessions) OVER (PARTITION BY month_start)")
    return monthly_df.filter(HAS_DATE).select("*", *named_columns(share_pct=share_expr))


def paid_search_share_trend(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return monthly paid search share, with MoM and YoY changes in percentage points."""
    measures = {
        "sessions": "sessions",
        "paid_search_sessions": "paid_search_sessions",
        "share_pct": "paid_search_pct",
        "month_before": "paid_search_pct_previous_month",
        "year_before": "paid_search_pct_prior_year",
    }
    change_cols = named_columns(
        mom_points="share_pct - month_before", yoy_points="share_pct - year_before"
    )
    monthly_df = query_measures(
        open_star(spark, source), measures, by=["month_start"]
    ).filter(HAS_DATE)
    return monthly_df.select("*", *change_cols).drop("month_before", "year_before")


def source_quality(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return engagement (two or more pageviews), session duration and page depth by source."""
    measures = [
        "sessions",
        "engaged_sessions",
        "engagement_rate_pct",
        "avg_session_seconds",
        "pageviews_per_session",
    ]
    return query_measures(open_star(spark, source), measures, by=[TRAFFIC_SOURCE])


def new_session_pct_by_source(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the count and share of new sessions by traffic source."""
    measures = ["sessions", "new_sessions", "new_session_pct"]
    return query_measures(open_star(spark, source), measures, by=[TRAFFIC_SOURCE])


def source_month_heatmap(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each traffic source's session distribution by month of year, excluding null dates."""
    share_exprs = {
        f"{month}_pct": percent(
            f"sum(if(month_number = {month_number}, sessions, 0))", "sum(sessions)"
        )
        for month_number, month in enumerate(MONTHS, 1)
    }
    return (
        query_measures(
            open_star(spark, source), ["sessions"], by=[TRAFFIC_SOURCE, "month_number"]
        )
        .filter("month_number IS NOT NULL")
        .groupBy(TRAFFIC_SOURCE)
        .agg(*named_columns(sessions="sum(sessions)", **share_exprs))
    )
