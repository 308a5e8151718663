"""Approximate metrics that use mergeable sketches to avoid large shuffles."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import literal, sql_literals, named_columns
from footfall.functions.times import month_start
from footfall.reports.users import get_user_sessions
from footfall.scratch import new_scratch_path
from footfall.sources.layer import Layer
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE
from footfall.star.model import StarSource, open_star
from footfall.star.rollup import SESSION_DURATION_EXPR, roll_up
from footfall.star.semantic import Slicers

USER_SKETCHES = "daily_user_sketches"

# Sketch sizes. The standard errors are 0.8% for HyperLogLog and 0.4% for theta sketches. Quantile
# rank error is at most 0.05%, and frequent-item count error is at most 0.03% of the row count.
HLL_BITS = 14
THETA_BITS = 16
QUANTILE_ACCURACY = 2_000
MAX_TRACKED_URLS = 12_000

# Merge table-wide sketches in two stages so that no single task receives a sketch from every file.
_MERGE_GROUP = "spark_partition_id() % 512 AS merge_group"


def approx_users(
    spark: SparkSession, source: StarSource, target: str | None = None
) -> DataFrame:
    """Write HLL sketches by day and traffic source, then estimate distinct users from them."""
    target = target or new_scratch_path(spark, "user-sketches")
    sketches_df = (
        get_user_sessions(open_star(spark, source))
        .groupBy("session_date", TRAFFIC_SOURCE)
        .agg(*named_columns(users=f"hll_sketch_agg(user_id, {HLL_BITS})"))
    )
    layer = Layer(spark, target)
    layer.replace(USER_SKETCHES, sketches_df)
    layer.publish()
    return users_from_sketches(spark, target)


def users_from_sketches(
    spark: SparkSession,
    location: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Estimate distinct users by month and source over a date range. Null marks a subtotal."""
    return (
        Slicers(start, end)
        .keep_dates(Layer(spark, location).read(USER_SKETCHES))
        .select("*", *named_columns(month_start=month_start("session_date")))
        .cube("month_start", TRAFFIC_SOURCE)
        .agg(*named_columns(users_estimate="hll_sketch_estimate(hll_union_agg(users))"))
    )


def approx_audience_overlap(spark: SparkSession, source: StarSource) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of traffic sources."""
    star = open_star(spark, source)
    source_pairs = ", ".join(
        f"struct({literal(a)}, {literal(b)})"
        for a, b in combinations(star.rules.source_types, 2)
    )
    return (
        star.sessions.filter("user_id IS NOT NULL")
        .selectExpr(TRAFFIC_SOURCE, "user_id", _MERGE_GROUP)
        .groupBy(TRAFFIC_SOURCE, "merge_group")
        .agg(*named_columns(users=f"theta_sketch_agg(user_id, {THETA_BITS})"))
        .groupBy(TRAFFIC_SOURCE)
        .agg(*named_columns(users=f"theta_union_agg(users, {THETA_BITS})"))
        .agg(
            *named_columns(
                audiences=f"map_from_entries(collect_list(struct({TRAFFIC_SOURCE}, users)))"
            )
        )
        .selectExpr(
            "audiences", f"inline(array({source_pairs})) AS (source_a, source_b)"
        )
        .selectExpr("*", "audiences[source_a] AS a", "audiences[source_b] AS b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .selectExpr(
            "source_a",
            "source_b",
            f"theta_sketch_estimate(theta_union(a, b, {THETA_BITS})) AS either_users",
            "least(theta_sketch_estimate(theta_intersection(a, b)), either_users) AS shared_users",
        )
    )


def approx_session_time_quantiles(
    spark: SparkSession,
    source: StarSource,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate duration percentiles by source for sessions with multiple timestamped pageviews."""
    star = open_star(spark, source)
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_expr = (
        f"percentile_approx(seconds, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return (
        star.pageviews.filter("pageview_created_at IS NOT NULL")
        .groupBy(SESSION_ID)
        .agg(
            *named_columns(
                seconds=SESSION_DURATION_EXPR,
                timed="min(website_pageview_id) < max(website_pageview_id)",
            )
        )
        .filter("timed")
        .join(roll_up(star), SESSION_ID)
        .groupBy(TRAFFIC_SOURCE)
        .agg(*named_columns(sessions="count(*)", estimates=quantiles_expr))
        .selectExpr(
            "*",
            f"posexplode(array({sql_literals(percentiles)})) AS (place, percentile)",
        )
        .selectExpr(
            TRAFFIC_SOURCE,
            "percentile",
            "sessions",
            "estimates[place] AS seconds_estimate",
        )
    )


def approx_frequent_urls(
    spark: SparkSession, source: StarSource, min_share: float = 0.0015
) -> DataFrame:
    """Return URLs with an estimated pageview share of at least ``min_share``, counting duplicates.

    Each task keeps a fixed-size frequent-items sketch, so the long tail is never shuffled.
    """
    sketch_expr = f"approx_top_k_accumulate(pageview_url, {MAX_TRACKED_URLS})"
    merge_expr = f"approx_top_k_combine(urls, {MAX_TRACKED_URLS})"
    estimate_expr = f"approx_top_k_estimate(urls, {MAX_TRACKED_URLS})"
    return (
        open_star(spark, source)
        .pageviews.filter("pageview_url IS NOT NULL")
        .selectExpr("pageview_url", _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(*named_columns(urls=sketch_expr, views="count(*)"))
        # Group by a constant, because Spark cannot merge zero sketches when the table is empty.
        .groupBy(named_columns(whole_table="true"))
        .agg(*named_columns(urls=merge_expr, total_views="sum(views)"))
        .selectExpr(
            f"inline({estimate_expr}) AS (pageview_url, views_estimate)", "total_views"
        )
        .filter(f"views_estimate >= {min_share}D * total_views")
    )
