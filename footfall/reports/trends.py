"""Reports that explain KPI changes: traffic anomalies, traffic mix shifts and product launches."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import case_when, named_columns
from footfall.functions.numbers import percent
from footfall.operators.frames import deduplicate_by_key
from footfall.star.facts import TRAFFIC_SOURCE
from footfall.star.measures import HAS_DATE
from footfall.star.model import StarSource, open_star
from footfall.star.semantic import query_measures


def traffic_anomalies(
    spark: SparkSession,
    source: StarSource,
    min_share: float = 0.5,
    min_deviations: float = 3.0,
) -> DataFrame:
    """Return calendar days with anomalous session counts, labeled as outages, dips or peaks.

    The baseline is the median for the same weekday from four weeks before to four weeks after. The
    deviation must exceed both ``min_share`` of the baseline and ``min_deviations`` Poisson standard
    deviations, which limits false alerts for both large and small shops.

    Only active periods are checked: days with more than one session, plus gaps of under four weeks
    between such days. This prevents an outlier timestamp from causing a false outage.
    """
    daily_df = query_measures(
        open_star(spark, source), ["sessions"], by=["session_date"]
    )
    daily_df = daily_df.withColumnRenamed("session_date", "full_date").dropna()
    baseline_window = (
        "PARTITION BY weekday(full_date) ORDER BY unix_date(full_date)"
        " RANGE BETWEEN 28 PRECEDING AND 28 FOLLOWING"
    )
    noise_threshold = f"{min_deviations}D * sqrt(usual_sessions + 1)"
    anomaly_type = case_when(
        [("sessions = 0", "outage"), ("sessions < usual_sessions", "dip")], "peak"
    )
    return (
        daily_df.filter("sessions > 1")
        .selectExpr(
            "full_date AS day", "lead(full_date) OVER (ORDER BY full_date) AS next_day"
        )
        .selectExpr(
            "explode(sequence(day, if(next_day <= day + 28, next_day - 1, day))) full_date"
        )
        .join(daily_df, "full_date", "left")
        .fillna({"sessions": 0})
        .selectExpr(
            "*", f"percentile(sessions, 0.5) OVER ({baseline_window}) AS usual_sessions"
        )
        .filter(
            f"abs(sessions - usual_sessions) > greatest({min_share}D * usual_sessions, {noise_threshold})"
        )
        .selectExpr("*", f"{anomaly_type} AS anomaly")
    )


def conversion_change_causes(spark: SparkSession, source: StarSource) -> DataFrame:
    """Decompose the monthly conversion rate change into mix and rate effects by traffic source.

    ``mix_points`` is the effect of a source gaining or losing traffic share while converting above
    or below the overall rate. ``rate_points`` is the effect of a change in the source's own rate.
    Both weight the two months equally. Across all sources they sum to the total change in
    percentage points.
    """
    monthly_df = query_measures(
        open_star(spark, source),
        ["sessions", "orders"],
        by=["month_start", TRAFFIC_SOURCE],
    )
    count_columns = ["sessions", "orders", "previous_sessions", "previous_orders"]
    # Emit each month's counts twice: as its own values and as the next month's previous_* values.
    stack_expr = (
        "stack(2, month_start, sessions, orders, 0L, 0L, add_months(month_start, 1),"
        f" 0L, 0L, sessions, orders) AS (month_start, {', '.join(count_columns)})"
    )
    monthly_totals = {
        f"all_{name}": f"sum({name}) OVER (PARTITION BY month_start)"
        for name in count_columns
    }
    current_rate = percent("orders", "sessions")
    previous_rate = percent("previous_orders", "previous_sessions")
    ratio_columns = named_columns(
        share="sessions / all_sessions",
        previous_share="previous_sessions / all_previous_sessions",
        rate=f"coalesce({current_rate}, {previous_rate})",
        previous_rate=f"coalesce({previous_rate}, {current_rate})",
        shop_rate="50 * (all_orders / all_sessions + all_previous_orders / all_previous_sessions)",
    )
    effect_columns = named_columns(
        mix_points="(share - previous_share) * ((rate + previous_rate) / 2 - shop_rate)",
        rate_points="(share + previous_share) / 2 * (rate - previous_rate)",
    )
    return (
        monthly_df.filter(HAS_DATE)
        .selectExpr(TRAFFIC_SOURCE, stack_expr)
        .groupBy("month_start", TRAFFIC_SOURCE)
        .agg(*named_columns(**{name: f"sum({name})" for name in count_columns}))
        .select("*", *named_columns(**monthly_totals))
        .filter("all_sessions > 0 AND all_previous_sessions > 0")
        .select("*", *ratio_columns)
        .select(
            "month_start",
            TRAFFIC_SOURCE,
            "sessions",
            "previous_sessions",
            *effect_columns,
        )
    )


def product_launch_impact(
    spark: SparkSession, source: StarSource, days: int = 28
) -> DataFrame:
    """Compare shop-wide conversion and revenue per session before and after each product launch.

    The launch day is the first day of the "after" period. Products without a date are excluded.
    ``days_before`` and ``days_after`` count the days with traffic, which shows when a period is
    incomplete.
    """
    star = open_star(spark, source)
    daily_df = query_measures(
        star, ["sessions", "orders", "revenue_usd"], by=["session_date"]
    )
    measures = {}
    for period, condition in (("before", "day < 0"), ("after", "day >= 0")):
        sessions, orders, revenue = (
            f"sum({name}) FILTER (WHERE {condition})"
            for name in ("sessions", "orders", "revenue_usd")
        )
        measures[f"days_{period}"] = f"count(sessions) FILTER (WHERE {condition})"
        measures[f"sessions_{period}"] = f"coalesce({sessions}, 0)"
        measures[f"cvr_{period}_pct"] = percent(orders, sessions)
        measures[f"revenue_per_session_{period}"] = f"double({revenue}) / {sessions}"
    return (
        deduplicate_by_key(star.products.filter("product_created_at IS NOT NULL"))
        .selectExpr(
            "product_id", "product_name", "date(product_created_at) AS launch_date"
        )
        .selectExpr("*", f"explode(sequence({-days}, {days - 1})) AS day")
        .selectExpr("*", "launch_date + day AS session_date")
        .join(daily_df, "session_date", "left")
        .groupBy("product_id", "product_name", "launch_date")
        .agg(*named_columns(**measures))
    )
