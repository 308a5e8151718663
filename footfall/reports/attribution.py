"""Multi-touch attribution of orders to traffic sources, based on each buyer's session history."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import case_when, literal, sql_literals, named_columns
from footfall.operators.frames import deduplicate_by_key
from footfall.operators.ordered import OrderedGroups, lead, running_count
from footfall.reports.users import get_user_sessions
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE
from footfall.star.model import Star, StarSource, open_star
from footfall.star.rollup import with_session_metrics


def order_touch_attribution(
    spark: SparkSession, source: StarSource, lookback_days: int = 30
) -> DataFrame:
    """Return orders per traffic source under first-touch, last-touch and linear attribution.

    An order's touchpoints are its session and the user's earlier sessions in the lookback window.
    """
    star = open_star(spark, source)
    attribution_columns = named_columns(
        first_touch_orders="sum(if(first_type = type_no, orders, 0))",
        last_touch_orders="sum(if(last_type = type_no, orders, 0))",
        linear_orders="sum(orders * (own_touches / all_touches))",
    )
    return (
        _aggregate_touchpoints(star, lookback_days)
        .selectExpr(
            "*", "aggregate(touches, 0L, (total, n) -> total + n) AS all_touches"
        )
        .selectExpr("*", "posexplode(touches) AS (type_no, own_touches)")
        .filter("own_touches > 0")
        .groupBy(
            named_columns(
                **{
                    TRAFFIC_SOURCE: f"array({sql_literals(star.rules.source_types)})[type_no]"
                }
            )
        )
        .agg(*attribution_columns)
    )


def _aggregate_touchpoints(star: Star, lookback_days: int) -> DataFrame:
    """Return each converted session's touchpoint counts by source and first and last source index.

    Joining touchpoints to orders would be quadratic for a shared user id. Instead, a marker row is
    inserted into the user's timeline at the start of the lookback window. Touchpoint counts are
    the running counts at the session minus those at the marker, and the first visit after the
    marker is the first touch.
    """
    source_indexes = {name: index for index, name in enumerate(star.rules.source_types)}
    source_index_expr = case_when(
        (f"{TRAFFIC_SOURCE} = {literal(name)}", index)
        for name, index in source_indexes.items()
    )
    sessions = get_user_sessions(star).selectExpr(
        SESSION_ID,
        "user_id",
        "created_at",
        "true AS is_visit",
        f"{source_index_expr} AS type_no",
    )
    timeline = (
        with_session_metrics(deduplicate_by_key(sessions), star, ["orders"])
        .selectExpr(
            "*",
            "explode(if(orders > 0, array(true, false), array(false))) AS is_marker",
        )
        .selectExpr(
            SESSION_ID,
            "user_id",
            "orders",
            f"if(is_marker, created_at - INTERVAL {lookback_days} DAYS, created_at) AS created_at",
            "NOT is_marker AS is_visit",
            "if(is_marker, NULL, type_no) AS type_no",
        )
    )
    running_counts = {
        f"visits_{index}": running_count(f"type_no = {index}")
        for index in source_indexes.values()
    }
    touch_count_exprs = ", ".join(
        f"sum(if(is_visit, {column}, -{column}))" for column in running_counts
    )
    agg_columns = named_columns(
        touches=f"array({touch_count_exprs})",
        first_type="max(if(is_visit, NULL, next_type))",
        last_type="max(type_no)",
    )
    return (
        OrderedGroups(sessions, "user_id", ["created_at", "is_visit", SESSION_ID])
        .annotate(
            timeline, next_type=lead("type_no", skip_nulls=True), **running_counts
        )
        .filter("orders > 0")
        .groupBy("user_id", SESSION_ID, "orders")
        .agg(*agg_columns)
    )
