"""Organic search keyword reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import urls
from footfall.functions.columns import named_columns
from footfall.functions.numbers import sum_money, percent
from footfall.operators.frames import deduplicate_by_key
from footfall.star.facts import SESSION_ID
from footfall.star.model import StarSource, open_star
from footfall.star.rollup import with_session_metrics


def organic_keywords(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return sessions, orders and revenue for unpaid referrals by host, keyword and landing page.

    Combinations that convert can inform paid campaigns. The keyword is the referer's ``q``
    parameter, decoded, trimmed and lowercased. An unknown host, keyword or page is null. Referers
    can be very long, so the host and ``q`` parameter are extracted before any shuffle.
    """
    star = open_star(spark, source)
    referrals_df = star.sessions.filter(
        "utm_source IS NULL AND http_referer IS NOT NULL"
    )
    referer_cols = named_columns(
        referer_host=urls.extract_host("http_referer"),
        q=urls.extract_search_parameter("http_referer"),
    )
    keyword_cols = named_columns(
        keyword=f"nullif(lower(trim({urls.decode_form_value('q')})), '')"
    )
    metric_aggs = named_columns(
        sessions="count(*)",
        orders="sum(orders)",
        revenue_usd=sum_money("revenue_usd"),
        conversion_rate_pct=percent("sum(orders)", "count(*)"),
    )
    sessions_df = deduplicate_by_key(referrals_df.select(SESSION_ID, *referer_cols))
    return (
        with_session_metrics(
            sessions_df, star, ["landing_url", "orders", "revenue_usd"]
        )
        .groupBy("referer_host", *keyword_cols, "landing_url")
        .agg(*metric_aggs)
    )
