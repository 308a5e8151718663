"""User reports: cohort retention, rolling active users and lifetime value.

Sessions are aggregated to one row per user, or per user and day or month, before any per-user
window. This limits skew: even a shared id with a third of all sessions has at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import named_columns
from footfall.functions.numbers import cast_money, sum_money, percent
from footfall.functions.times import earliest_value, month_index, month_start
from footfall.operators.frames import deduplicate_by_key
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE
from footfall.star.model import Star, StarSource, open_star
from footfall.star.rollup import roll_up

HAS_USER_AND_TIME = "user_id IS NOT NULL AND created_at IS NOT NULL"


def get_user_sessions(star: Star) -> DataFrame:
    """Return sessions with a non-null user id and timestamp, without deduplicating them."""
    return star.sessions.filter(HAS_USER_AND_TIME)


def user_cohort_retention(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return monthly active users and retention for cohorts defined by first-seen month."""
    cohort_size = (
        "max(if(months_since = 0, active_users, NULL)) OVER (PARTITION BY cohort_month)"
    )
    return (
        deduplicate_by_key(get_user_sessions(open_star(spark, source)))
        .groupBy("user_id", *named_columns(month=month_start("session_date")))
        .agg(*named_columns(sessions="count(*)"))
        .selectExpr("*", "min(month) OVER (PARTITION BY user_id) AS cohort_month")
        .groupBy(
            "cohort_month",
            *named_columns(
                months_since=f"{month_index('month')} - {month_index('cohort_month')}"
            ),
        )
        .agg(*named_columns(active_users="count(*)", sessions="sum(sessions)"))
        .selectExpr(
            "cohort_month",
            "months_since",
            f"{cohort_size} AS cohort_users",
            "active_users",
            "sessions",
        )
        .select(
            "*", *named_columns(retention_pct=percent("active_users", "cohort_users"))
        )
    )


def user_lifetime_value(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each user's first visit time and source, sessions, orders and profit after refunds."""
    measures = ["orders", "revenue_usd", "profit_usd", "refunds_usd"]
    return (
        roll_up(open_star(spark, source), measures)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            *named_columns(
                first_seen_at="min(created_at)",
                traffic_source_type=earliest_value(
                    TRAFFIC_SOURCE, "created_at", SESSION_ID
                ),
                sessions="count(*)",
                orders="sum(orders)",
                revenue_usd=sum_money("revenue_usd"),
                refunds_usd=sum_money("refunds_usd"),
                lifetime_value_usd=cast_money("sum(profit_usd) - sum(refunds_usd)"),
            )
        )
    )


def rolling_active_users(
    spark: SparkSession, source: StarSource, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact distinct user counts over the trailing ``spans`` days for each day with traffic.

    Each visit opens an activity interval that ends when the span expires or the user visits again.
    Emitting +1 at its start and -1 at its end turns each count into a running sum over days. A
    distinct count per window would instead replicate every visit for each day of the span.
    """
    next_visit = "lead(session_date) OVER (PARTITION BY user_id ORDER BY session_date)"
    gap_days = f"datediff({next_visit}, session_date)"
    intervals_df = (
        get_user_sessions(open_star(spark, source))
        .select("user_id", "session_date")
        .distinct()
        .selectExpr("session_date", f"least({gap_days}, {max(spans)}) AS gap")
        .groupBy("session_date", "gap")
        .agg(*named_columns(users="count(*)"))
    )
    stack_args = ", ".join(
        f"{span}, session_date, users, {span}, date_add(session_date, least(gap, {span})), -users"
        for span in spans
    )
    daily_deltas = {
        f"users_{span}d": f"sum(if(span = {span}, change, 0))" for span in spans
    }
    running_totals = {
        name: f"sum({name}) OVER (ORDER BY session_date)" for name in daily_deltas
    }
    return (
        intervals_df.selectExpr(
            f"stack({2 * len(spans)}, {stack_args}) AS (span, session_date, change)"
        )
        .groupBy("session_date")
        .agg(*named_columns(has_traffic="any(change > 0)", **daily_deltas))
        .select("session_date", "has_traffic", *named_columns(**running_totals))
        .filter("has_traffic")
        .drop("has_traffic")
    )
