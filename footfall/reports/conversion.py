"""Session conversion reports by time, device, traffic source, entry page and campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import literal, named_columns
from footfall.operators.frames import rank_top_n
from footfall.star.facts import TRAFFIC_SOURCE
from footfall.star.measures import HAS_DATE
from footfall.star.model import StarSource, open_star
from footfall.star.semantic import Slicers, query_measures, build_monthly_cards

CONVERSION_MEASURES = ["sessions", "orders", "conversion_rate_pct"]
CONVERSION_CARDS = [
    "conversion_rate_pct",
    "bounce_rate_pct",
    "desktop_cvr_pct",
    "mobile_cvr_pct",
]


def kpi_conversion(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return one row of KPIs: overall and per-device conversion rates, and bounce rate."""
    return query_measures(
        open_star(spark, source), ["sessions", "orders", *CONVERSION_CARDS]
    )


def kpi_conversion_mom_py(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return monthly conversion KPIs with month-over-month and year-over-year comparisons."""
    return build_monthly_cards(
        open_star(spark, source), {card: card for card in CONVERSION_CARDS}
    )


def cvr_month_device(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the conversion rate by month and device type."""
    star = open_star(spark, source)
    return query_measures(
        star, CONVERSION_MEASURES, by=["month_start", "device_type"]
    ).filter(HAS_DATE)


def cvr_bounce_by_source(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return conversion and bounce rates by traffic source."""
    measures = [
        "sessions",
        "orders",
        "bounced_sessions",
        "conversion_rate_pct",
        "bounce_rate_pct",
    ]
    return query_measures(open_star(spark, source), measures, by=[TRAFFIC_SOURCE])


def cvr_by_entry_page(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return conversion and bounce rates for the home page and each landing page."""
    pages_df = query_measures(
        open_star(spark, source),
        [*CONVERSION_MEASURES, "bounce_rate_pct"],
        by=["entry_page"],
    )
    return pages_df.filter("entry_page IS NOT NULL")


def cvr_by_hour_period(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return sessions and conversion rate by daypart."""
    return (
        query_measures(
            open_star(spark, source),
            CONVERSION_MEASURES,
            by=["hour_period", "hour_period_order"],
        )
        .filter("hour_period IS NOT NULL")
        .withColumnRenamed("hour_period_order", "sort_order")
    )


def sessions_dim_hour(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return sessions and conversion rate by hour of day, with each hour's daypart."""
    hourly_df = query_measures(
        open_star(spark, source),
        CONVERSION_MEASURES,
        by=["session_hour", "hour_period"],
    )
    return hourly_df.filter("session_hour IS NOT NULL")


def daily_performance(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return sessions, new session share and conversion rate by day of week."""
    measures = ["sessions", "orders", "new_session_pct", "conversion_rate_pct"]
    day_of_week_df = query_measures(
        open_star(spark, source), measures, by=["day_name", "day_sort_order"]
    )
    return day_of_week_df.filter("day_name IS NOT NULL")


def sessions_dim_date(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return sessions and orders for every calendar date, zero-filled to make outages visible."""
    star = open_star(spark, source)
    daily_df = query_measures(star, CONVERSION_MEASURES, by=["session_date"])
    return (
        star.dates.join(daily_df, F.expr("full_date = session_date"), "left")
        .select("full_date", "is_weekend", *CONVERSION_MEASURES)
        .fillna(0, ["sessions", "orders"])
    )


def pageviews_converted_vs_not(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compare pageview counts between converted and non-converted sessions."""
    measures = {
        "sessions": "sessions",
        "pageviews": "pageviews",
        "avg_pageviews": "pageviews_per_session",
    }
    return query_measures(open_star(spark, source), measures, by=["converted"])


def cvr_source_device(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return desktop, mobile and overall conversion rates by traffic source."""
    device_measures = [
        "desktop_sessions",
        "mobile_sessions",
        "desktop_cvr_pct",
        "mobile_cvr_pct",
    ]
    sources_df = query_measures(
        open_star(spark, source),
        [*device_measures, "conversion_rate_pct"],
        by=[TRAFFIC_SOURCE],
    )
    return sources_df.withColumnRenamed("conversion_rate_pct", "total_cvr_pct")


def top_campaigns(
    spark: SparkSession, source: StarSource, count: int = 20
) -> DataFrame:
    """Return the top ad variants by order count, breaking ties by sessions and then by name."""
    variant_cols = ["utm_source", "utm_campaign", "utm_content"]
    measures = ["sessions", "orders", "revenue_usd", "conversion_rate_pct"]
    variants_df = query_measures(open_star(spark, source), measures, by=variant_cols)
    sort_cols = [
        F.desc("orders"),
        F.desc("sessions"),
        *map(F.asc_nulls_last, variant_cols),
    ]
    return rank_top_n(
        variants_df.filter("utm_campaign IS NOT NULL"),
        sort_cols,
        count,
        "campaign_rank",
    )


def lander_ab_test(
    spark: SparkSession, source: StarSource, critical_z: float = 1.96
) -> DataFrame:
    """Run a monthly two-proportion z-test of conversion on each landing page vs. the home page.

    The z-score is null when all or none of the compared sessions converted.
    """
    star = open_star(spark, source)
    urls = [url for url, _ in star.rules.entry_pages]
    is_home = f"landing_url = {literal(urls[0])}"
    pages_df = query_measures(
        star,
        {"lander_sessions": "sessions", "lander_converted": "converted_sessions"},
        by=["month_start", "landing_url"],
        slicers=Slicers(landing_url=urls),
    )
    month_window = "OVER (PARTITION BY month_start)"
    home_cols = named_columns(
        home_sessions=f"max(if({is_home}, lander_sessions, NULL)) {month_window}",
        home_converted=f"max(if({is_home}, lander_converted, NULL)) {month_window}",
    )
    pooled_rate = (
        "((lander_converted + home_converted) / (lander_sessions + home_sessions))"
    )
    lift = "lander_converted / lander_sessions - home_converted / home_sessions"
    standard_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / lander_sessions + 1 / home_sessions))"
    return (
        pages_df.filter(HAS_DATE)
        .select("*", *home_cols)
        .filter(f"NOT {is_home} AND home_sessions IS NOT NULL")
        .withColumnRenamed("landing_url", "lander_url")
        .selectExpr("*", f"try_divide({lift}, {standard_error}) AS z_score")
        .selectExpr(
            "*", f"coalesce(abs(z_score) >= {critical_z}D, false) AS significant"
        )
    )
