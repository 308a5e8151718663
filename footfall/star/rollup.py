"""Aggregate pageview and order metrics to one row per session, the basis for most reports.

Pageviews, orders, items and refunds are each aggregated to one row per parent before joining, which
prevents fan-out. Partial aggregation reduces even a skewed session with a third of all pageviews to
one row per task before the shuffle. Only requested metrics are computed, and only their source
tables are read.
"""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import literal, named_columns
from footfall.functions.numbers import cast_money, sum_money
from footfall.functions.times import earliest_value, seconds_between
from footfall.operators.frames import deduplicate_by_key
from footfall.rules import Rules
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE, PAGEVIEW_ID, PAGEVIEW_ORDER
from footfall.star.model import Star, StarSource, open_star


class SessionMetric(NamedTuple):
    """A per-session aggregate expression and its default for sessions with no matching rows."""

    aggregate: str
    if_none: str = "NULL"


SESSION_DURATION_EXPR = seconds_between(
    "min(pageview_created_at)", "max(pageview_created_at)"
)

ENGAGEMENT_METRICS = {"engaged", "bounced"}

ORDER_METRICS = {
    "orders": SessionMetric("count(*)", "0"),
    "converted": SessionMetric("count(*) > 0", "false"),
    "revenue_usd": SessionMetric(sum_money("order_revenue_usd"), cast_money("0")),
    "profit_usd": SessionMetric(sum_money("order_profit_usd"), cast_money("0")),
    "order_items": SessionMetric("sum(items)", "0"),
    "refunds_usd": SessionMetric(sum_money("refunded_usd"), cast_money("0")),
}


def get_pageview_metrics(rules: Rules) -> dict[str, SessionMetric]:
    """Return the session metrics computed from pageviews, keyed by name.

    Under the default rules, all metrics except ``pageviews`` are unaffected by duplicates, so they
    do not require shuffling individual pageviews.
    """
    funnel_metrics = {
        f"reached_{column}": SessionMetric(f"any(page_type = {literal(page)})", "false")
        for page, column in zip(rules.funnel_pages, rules.funnel_columns, strict=True)
    }
    has_min_pageviews = (
        f"count(DISTINCT {PAGEVIEW_ID}) >= {rules.engaged_from_pageviews}"
    )
    if rules.engaged_from_pageviews == 2:
        has_min_pageviews = f"min({PAGEVIEW_ID}) < max({PAGEVIEW_ID})"
    is_engaged = _is_engaged_expr(rules, has_min_pageviews, SESSION_DURATION_EXPR)
    return {
        "pageviews": SessionMetric(f"count({PAGEVIEW_ID})", "0"),
        "bounced": SessionMetric(f"NOT ({is_engaged})", "false"),
        "engaged": SessionMetric(is_engaged, "false"),
        "landing_url": SessionMetric(earliest_value("pageview_url", *PAGEVIEW_ORDER)),
        "session_seconds": SessionMetric(SESSION_DURATION_EXPR, "0D"),
        **funnel_metrics,
        "confirmed": SessionMetric(
            f"any(page_type = {literal(rules.confirmation_page)})", "false"
        ),
    }


def get_metric_names(rules: Rules) -> list[str]:
    """Return the names of all session metrics supported by ``roll_up``."""
    return [*get_pageview_metrics(rules), *ORDER_METRICS]


def roll_up(star: Star, metric_names: Iterable[str] = ()) -> DataFrame:
    """Return deduplicated sessions with the requested metrics. Orphaned fact rows are ignored."""
    sessions_df = (
        deduplicate_by_key(star.sessions) if star.rollup is None else star.rollup
    )
    return with_session_metrics(sessions_df, star, metric_names)


def with_session_metrics(
    sessions_df: DataFrame, star: Star, metric_names: Iterable[str]
) -> DataFrame:
    """Add any requested metrics missing from ``sessions_df``, which must be deduplicated."""
    metric_names = set(metric_names)
    if unknown_names := metric_names.difference(get_metric_names(star.rules)):
        raise ValueError(f"Unknown session figures: {sorted(unknown_names)}")
    metric_names.difference_update(sessions_df.columns)
    if pageview_metrics := _select_metrics(
        get_pageview_metrics(star.rules), metric_names
    ):
        sessions_df = _join_metrics(
            sessions_df,
            _aggregate_pageviews_by_session(star, pageview_metrics),
            pageview_metrics,
        )
    if order_metrics := _select_metrics(ORDER_METRICS, metric_names):
        sessions_df = _join_metrics(
            sessions_df,
            _aggregate_orders_by_session(star, order_metrics),
            order_metrics,
        )
    return sessions_df


def sum_refunds_by(star: Star, group_key: str) -> DataFrame:
    """Sum deduplicated refunds into ``refunded_usd``, grouped by an order or order item key."""
    aggregates = named_columns(refunded_usd=sum_money("refund_amount_usd"))
    return deduplicate_by_key(star.refunds).groupBy(group_key).agg(*aggregates)


def session_rollup(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each session's traffic source, length, landing page, funnel flags and orders."""
    star = open_star(spark, source)
    funnel_flags = (f"reached_{page}" for page in star.rules.funnel_columns)
    metric_names = [
        "pageviews",
        "landing_url",
        "session_seconds",
        *funnel_flags,
        "orders",
        "converted",
    ]
    return roll_up(star, metric_names).selectExpr(
        SESSION_ID, TRAFFIC_SOURCE, *metric_names
    )


def _is_engaged_expr(rules: Rules, has_min_pageviews: str, duration_expr: str) -> str:
    if rules.engaged_from_seconds is None:
        return has_min_pageviews
    return f"{has_min_pageviews} OR coalesce({duration_expr}, 0) >= {rules.engaged_from_seconds}"


def _select_metrics(
    metrics: dict[str, SessionMetric], names: Collection[str]
) -> dict[str, SessionMetric]:
    return {name: metric for name, metric in metrics.items() if name in names}


def _join_metrics(
    sessions_df: DataFrame, metrics_df: DataFrame, metrics: dict[str, SessionMetric]
) -> DataFrame:
    metric_exprs = (
        f"coalesce({name}, {metric.if_none}) AS {name}"
        for name, metric in metrics.items()
    )
    return sessions_df.join(metrics_df, SESSION_ID, "left").selectExpr(
        *sessions_df.columns, *metric_exprs
    )


def _aggregate_by_session(
    df: DataFrame, metrics: dict[str, SessionMetric]
) -> DataFrame:
    aggregates = named_columns(
        **{name: metric.aggregate for name, metric in metrics.items()}
    )
    return df.groupBy(SESSION_ID).agg(*aggregates)


def _aggregate_pageviews_by_session(
    star: Star, metrics: dict[str, SessionMetric]
) -> DataFrame:
    """Aggregate all pageview rows by session, then subtract duplicates from the pageview count.

    Detecting duplicates shuffles two IDs per pageview and produces few rows. A distinct count would
    include every other metric in that shuffle, then shuffle nearly every pageview again. When
    engagement depends on the pageview count, it is therefore derived from the corrected count.
    """
    min_pageviews = star.rules.engaged_from_pageviews
    if min_pageviews != 2 and metrics.keys() & ENGAGEMENT_METRICS:
        base_names = {*metrics, "pageviews", "session_seconds"} - ENGAGEMENT_METRICS
        base_df = _aggregate_pageviews_by_session(
            star, _select_metrics(get_pageview_metrics(star.rules), base_names)
        )
        is_engaged = _is_engaged_expr(
            star.rules, f"pageviews >= {min_pageviews}", "session_seconds"
        )
        return base_df.select(
            "*", *named_columns(engaged=is_engaged, bounced=f"NOT ({is_engaged})")
        ).select(SESSION_ID, *metrics)
    metrics_df = _aggregate_by_session(star.pageviews, metrics)
    if "pageviews" not in metrics or star.distinct_views:
        return metrics_df
    duplicate_counts_df = (
        star.pageviews.groupBy(PAGEVIEW_ID, SESSION_ID)
        .agg(*named_columns(copies=f"count({PAGEVIEW_ID})"))
        .filter("copies > 1")
        .groupBy(SESSION_ID)
        .agg(*named_columns(surplus="sum(copies - 1)"))
    )
    distinct_count = F.expr("pageviews - coalesce(surplus, 0)")
    return metrics_df.join(duplicate_counts_df, SESSION_ID, "left").withColumn(
        "pageviews", distinct_count
    )


def _aggregate_orders_by_session(
    star: Star, metrics: dict[str, SessionMetric]
) -> DataFrame:
    orders_df = deduplicate_by_key(star.orders)
    if "order_items" in metrics:
        item_counts_df = (
            deduplicate_by_key(star.items)
            .groupBy("order_id")
            .agg(*named_columns(items="count(*)"))
        )
        orders_df = orders_df.join(item_counts_df, "order_id", "left")
    if "refunds_usd" in metrics:
        orders_df = orders_df.join(sum_refunds_by(star, "order_id"), "order_id", "left")
    return _aggregate_by_session(orders_df, metrics)
