"""Forecast daily sessions per traffic source.

A linear trend and weekday and month seasonality are fitted to total shop traffic, then scaled to
each source's recent level. Spikes, outages and periods when the shop was closed are excluded as
unrepresentative. The fit uses window functions over one row per source and day, so a source with
most of the sessions causes no data skew.

The fit is then evaluated on the last week. If its error exceeds the typical week-over-week change,
for example after a campaign starts or stops, the forecast shifts towards a seasonal naive baseline
that repeats the last week.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import literal, named_columns
from footfall.scratch import new_scratch_path, staged
from footfall.sources.layer import Layer
from footfall.star.facts import TRAFFIC_SOURCE
from footfall.star.model import StarSource, open_star
from footfall.star.semantic import query_measures

log = logging.getLogger(__name__)

# Days without traffic are zero-filled if they are within this many days of a day with traffic or of
# the forecast period. Otherwise the shop is assumed to have been closed.
OPEN_DAY_WINDOW_DAYS = 35
MIN_TREND_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 14

# A day is an outlier if it deviates from the surrounding days by more than both this fraction and
# this many standard deviations.
OUTLIER_SHARE = 0.35
OUTLIER_DEVIATIONS = 3.0

# The shop is treated as closed in weeks with less than this fraction of typical traffic.
MIN_OPEN_SHARE = 0.15

# Pseudo-count of sessions that shrinks seasonal factors towards 1.
PRIOR_SESSIONS = 100

# Absolute and relative tolerances, both subtracted from the fit's daily errors in the last week.
TOLERANCE_SESSIONS = 0.5
TOLERANCE_SHARE = 0.01

FORECAST_TABLE = "forecast"
FORECAST_ERRORS_TABLE = "forecast_errors"

_SERIES_PARTITION = f"PARTITION BY {TRAFFIC_SOURCE}"


def daily_sessions_forecast(
    spark: SparkSession,
    source: StarSource,
    target: str | None = None,
    first_day: date = date(2015, 4, 1),
    days: int = 30,
) -> DataFrame:
    """Return forecast and actual daily sessions per source, starting at ``first_day``.

    The model is fitted on earlier sessions only. The forecast is published to ``target``, along with
    its mean absolute error and that of a baseline that repeats the last week of history.
    """
    layer = Layer(spark, target or new_scratch_path(spark, FORECAST_TABLE))
    daily_sessions = query_measures(
        open_star(spark, source), ["sessions"], by=[TRAFFIC_SOURCE, "session_date"]
    )
    with staged(daily_sessions) as counts:
        layer.replace(FORECAST_TABLE, forecast_from_counts(counts, first_day, days))
    mae_aggs = named_columns(
        forecast="avg(abs(forecast_sessions - actual_sessions))",
        baseline="avg(abs(baseline_sessions - actual_sessions))",
    )
    layer.replace(FORECAST_ERRORS_TABLE, layer.read(FORECAST_TABLE).agg(*mae_aggs))
    layer.publish()
    log.info(
        "Mean absolute errors: %s", layer.read(FORECAST_ERRORS_TABLE).first().asDict()
    )
    return layer.read(FORECAST_TABLE).drop("baseline_sessions")


def forecast_from_counts(counts: DataFrame, first_day: date, days: int) -> DataFrame:
    """Compute the forecast and baseline from ``sessions`` counts by source and ``session_date``."""
    series = _with_trend(
        _with_weights(_build_date_spine(counts, first_day, days)), "total"
    )
    # Peak months bias the initial trend, so refit it with monthly seasonality removed.
    series = series.selectExpr(
        "*", f"total / {_seasonal_factor('total', 'month')} AS evened"
    )
    series = _with_trend(series, "evened")
    for value_col, season_col in (
        ("total", "weekday"),
        ("total", "month"),
        ("sessions", "weekday"),
    ):
        series = series.withColumn(
            "shape", F.expr(f"shape * {_seasonal_factor(value_col, season_col)}")
        )

    decayed_weight = f"weight * pow(2, least(day, 0) / {LEVEL_HALF_LIFE_DAYS})"
    level = f"sum({decayed_weight} * sessions) OVER ({_SERIES_PARTITION}) / sum({decayed_weight} * shape) OVER ({_SERIES_PARTITION})"
    baseline = f"sum(if(day BETWEEN -7 AND -1, sessions, 0)) OVER ({_SERIES_PARTITION}, weekday)"
    series = _with_baseline_weight(series.selectExpr("*", f"shape * {level} AS fitted"))
    return series.selectExpr(
        TRAFFIC_SOURCE,
        "session_date AS forecast_date",
        "sessions AS actual_sessions",
        f"(1 - distrust) * fitted + distrust * {baseline} AS forecast_sessions",
        f"{baseline} AS baseline_sessions",
    ).filter(f"forecast_date >= {literal(first_day)}")


def _with_baseline_weight(series: DataFrame) -> DataFrame:
    """Add ``distrust``, the baseline's weight in the blended forecast.

    The weight is 0 when the fit's error is at most the baseline's and reaches 1 at twice that.
    Errors are medians, so they are robust to a single outlier. All sources share the shop's trend
    and seasonality, so each source's weight is at least the weight implied by their summed errors.
    """
    previous_week = f"lag(sessions, 7) OVER ({_SERIES_PARTITION} ORDER BY day)"
    excess_error = f"greatest(abs(sessions - fitted) - {TOLERANCE_SESSIONS}D - {TOLERANCE_SHARE}D * sessions, 0)"
    median_errors = named_columns(
        of_fit=f"median(if(day BETWEEN -7 AND -1, {excess_error}, NULL)) OVER ({_SERIES_PARTITION})",
        of_baseline=f"median(if(day BETWEEN -28 AND -1, weekly_change, NULL)) OVER ({_SERIES_PARTITION})",
    )
    source_error_ratio = "of_fit / (of_baseline + 1e-9)"
    day_window = "OVER (PARTITION BY day)"
    shop_error_ratio = (
        f"sum(of_fit) {day_window} / sum(of_baseline + 1e-9) {day_window}"
    )
    return (
        series.selectExpr("*", f"abs(sessions - {previous_week}) AS weekly_change")
        .select("*", *median_errors)
        .selectExpr(
            "*",
            f"least(greatest({source_error_ratio}, {shop_error_ratio}, 1), 2) - 1 AS distrust",
        )
    )


def _build_date_spine(counts: DataFrame, first_day: date, days: int) -> DataFrame:
    """Build one row per open day for each source seen before ``first_day``, which is ``day`` 0."""
    first_day_sql = literal(first_day)
    window_days = OPEN_DAY_WINDOW_DAYS
    history = counts.selectExpr(
        TRAFFIC_SOURCE, f"datediff(session_date, {first_day_sql}) AS day"
    ).filter("day < 0")
    open_ranges = f"transform(busy, day -> sequence(day - {window_days}, least(day + {window_days}, -1)))"
    open_days = (
        f"array_union(flatten({open_ranges}), sequence(-{window_days}, {days - 1}))"
    )
    return (
        history.agg(
            *named_columns(
                sources=f"collect_set({TRAFFIC_SOURCE})", busy="collect_set(day)"
            )
        )
        .selectExpr(
            "sources",
            "least(array_min(busy), -7) AS start",
            f"explode({open_days}) AS day",
        )
        .filter("day >= start")
        .selectExpr(
            f"explode(sources) AS {TRAFFIC_SOURCE}",
            "day",
            f"{first_day_sql} + day AS session_date",
        )
        .join(counts, [TRAFFIC_SOURCE, "session_date"], "left")
        .fillna({"sessions": 0})
        .selectExpr(
            "*",
            "sum(sessions) OVER (PARTITION BY day) AS total",
            "weekday(session_date) AS weekday",
            "month(session_date) AS month",
        )
        .repartition(TRAFFIC_SOURCE)
    )


def _with_weights(series: DataFrame) -> DataFrame:
    """Add each day's ``weight`` in the fit: 1 for past open days that are not outliers, else 0.

    Outlier detection uses only medians, so one extreme day cannot cause others to be flagged.
    """
    nonzero_past_total = "if(day < 0 AND total > 0, total, NULL)"
    weekday_median = f"coalesce(percentile({nonzero_past_total}, 0.5) OVER ({_SERIES_PARTITION}, weekday), 1)"
    rolling_window = (
        f"{_SERIES_PARTITION} ORDER BY day RANGE BETWEEN 7 PRECEDING AND 7 FOLLOWING"
    )
    expected = f"of_weekday * percentile(if(day < 0, total / of_weekday, NULL), 0.5) OVER ({rolling_window})"
    is_open = f"usual + 1 >= {MIN_OPEN_SHARE}D * of_weekday"
    max_deviation = (
        f"greatest({OUTLIER_SHARE}D * usual, {OUTLIER_DEVIATIONS}D * sqrt(usual + 1))"
    )
    is_inlier = f"day < 0 AND {is_open} AND abs(total - usual) <= {max_deviation}"
    weight = f"double(if(any(ordinary) OVER ({_SERIES_PARTITION}), ordinary, day < 0))"
    return (
        series.selectExpr("*", f"{weekday_median} AS of_weekday")
        .selectExpr("*", f"{expected} AS usual")
        .selectExpr("*", f"{is_inlier} AS ordinary")
        .selectExpr("*", f"{weight} AS weight")
    )


def _with_trend(series: DataFrame, value_col: str) -> DataFrame:
    """Set ``shape`` to the least-squares trend, clamped above zero, or to 1 for a short history."""
    inlier_value = f"if(weight = 1, {value_col}, NULL)"
    fit_aggs = {
        "fitted_days": f"count({inlier_value})",
        "mean": f"avg({inlier_value})",
        "intercept": f"regr_intercept({inlier_value}, day)",
        "slope": f"regr_slope({inlier_value}, day)",
    }
    trend = "greatest(intercept + slope * day, mean / 10)"
    shape = f"if(fitted_days >= {MIN_TREND_DAYS} AND mean > 0, {trend}, 1)"
    fit_cols = {
        name: F.expr(f"{agg} OVER ({_SERIES_PARTITION})")
        for name, agg in fit_aggs.items()
    }
    return series.withColumns(fit_cols).withColumn("shape", F.expr(shape))


def _seasonal_factor(value_col: str, season_col: str) -> str:
    """Return SQL for each season's smoothed ratio of observed counts to those ``shape`` predicts."""
    scale = f"sum(weight * {value_col}) OVER ({_SERIES_PARTITION}) / sum(weight * shape) OVER ({_SERIES_PARTITION})"
    observed = f"sum(weight * {value_col}) OVER ({_SERIES_PARTITION}, {season_col})"
    expected = f"{scale} * sum(weight * shape) OVER ({_SERIES_PARTITION}, {season_col})"
    return f"(({observed} + {PRIOR_SESSIONS}) / ({expected} + {PRIOR_SESSIONS}))"
