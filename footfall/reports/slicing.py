"""Reports that support dashboard slicers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import named_columns
from footfall.functions.numbers import percent
from footfall.operators.frames import create_local_df
from footfall.operators.periods import Period, compare_periods
from footfall.reports.conversion import CONVERSION_CARDS
from footfall.reports.traffic import TRAFFIC_CARDS
from footfall.rules import DEFAULT_RULES
from footfall.star.facts import TRAFFIC_SOURCE
from footfall.star.measures import HAS_DATE, PERIOD_DIMENSIONS
from footfall.star.model import StarSource, open_star
from footfall.star.semantic import (
    NO_SLICERS,
    Slicers,
    query_measures,
    query_measures_by_calendar,
)

NEW_PAID_DESKTOP_2014 = Slicers(
    start=date(2014, 1, 1),
    end=date(2014, 12, 31),
    traffic_source_type=DEFAULT_RULES.paid_search,
    device_type=["desktop"],
    is_repeat_session=[0],
)

SEARCH_TRAFFIC_2014 = Slicers(
    start=date(2014, 1, 15),
    end=date(2014, 12, 20),
    traffic_source_type=["paid_gsearch", "organic_search"],
)

ALL_CARDS = TRAFFIC_CARDS | {card: card for card in CONVERSION_CARDS}

_PERIOD_KEY = ("scope", "period_start", "period_end")
_MONTHS_BACK = {"previous_month": 1, "prior_year": 12}

SALES_MEASURES = (
    "sessions",
    "users",
    "pageviews_per_session",
    "orders",
    "order_items",
    "revenue_usd",
    "profit_usd",
    "refunds_usd",
)


def report_filter(
    spark: SparkSession, source: StarSource, slicers: Slicers = NEW_PAID_DESKTOP_2014
) -> DataFrame:
    """Return monthly totals for the filtered sessions and their pageviews, orders and items."""
    measures = [
        "sessions",
        "users",
        "pageviews",
        "orders",
        "order_items",
        "conversion_rate_pct",
    ]
    return query_measures(
        open_star(spark, source), measures, ["month_start"], slicers
    ).filter(HAS_DATE)


def semantic_model_query(
    spark: SparkSession,
    source: StarSource,
    measures: Sequence[str] = SALES_MEASURES,
    by: Sequence[str] = ("session_year", TRAFFIC_SOURCE, "product_name"),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Query the semantic model with the given measures, dimensions and slicers.

    By default, return metrics for the sessions that purchased each product and its sales in those
    sessions, grouped by year, traffic source and product.
    """
    return query_measures(open_star(spark, source), measures, by, slicers)


def kpi_cards_date_range(
    spark: SparkSession, source: StarSource, slicers: Slicers = SEARCH_TRAFFIC_2014
) -> DataFrame:
    """Return all ten KPIs for a date range and each of its months, with prior-period comparisons.

    Baselines are each period shifted back one and twelve months. They use the same non-date
    slicers, may fall outside the range, and are null if they contain no sessions.
    """
    if not (slicers.start and slicers.end) or slicers.start > slicers.end:
        raise ValueError(
            "The cards need a first day and a last day that is not before it"
        )
    if period_filters := sorted(slicers.picks.keys() & PERIOD_DIMENSIONS):
        raise ValueError(
            f"Choose the period by its first and last day, not by {period_filters}"
        )
    date_range = Period(slicers.start, slicers.end)
    extended_slicers = Slicers(
        date_range.moved_back(12).start, date_range.end, **slicers.picks
    )
    kpis_df = query_measures_by_calendar(
        open_star(spark, source),
        ALL_CARDS,
        _build_card_calendar(spark, date_range),
        extended_slicers,
    )
    current_aggs = {
        card: f"max({card}) FILTER (WHERE months_back = 0)" for card in ALL_CARDS
    }
    baseline_aggs = {
        f"{card}_{baseline}": f"max({card}) FILTER (WHERE months_back = {months_back} AND total_sessions > 0)"
        for card in ALL_CARDS
        for baseline, months_back in _MONTHS_BACK.items()
    }
    periods_df = kpis_df.groupBy(*_PERIOD_KEY).agg(
        *named_columns(**current_aggs, **baseline_aggs)
    )
    return compare_periods(periods_df, list(ALL_CARDS), _PERIOD_KEY)


def kpi_slicer_totals(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return a cube of sessions, exact distinct users and conversion by year, source and device.

    A true ``all_`` flag marks an unfiltered dimension, distinguishing a subtotal from a null value.
    Only a user's first row in each group counts toward distinct users. Flagging those rows makes
    all counts additive, avoiding aggregation state or shuffled rows per user and grouping set.
    """
    subtotal_flags = {
        "all_years": "session_year",
        "all_sources": TRAFFIC_SOURCE,
        "all_devices": "device_type",
    }
    dimensions = list(subtotal_flags.values())
    user_totals_df = query_measures(
        open_star(spark, source), ["sessions", "orders"], by=["user_id", *dimensions]
    )
    first_row_exprs = {}
    # Every subset of the three dimensions is a prefix of one of their three rotations.
    for rotation in range(len(dimensions)):
        sort_cols = dimensions[rotation:] + dimensions[:rotation]
        user_totals_df = user_totals_df.selectExpr(
            "*", f"{_common_prefix_length_expr(sort_cols)} AS shared_{rotation}"
        )
        for prefix_length in range(len(dimensions) + 1):
            flag_values = ", ".join(
                str(dimension in sort_cols[prefix_length:]) for dimension in dimensions
            )
            first_row_exprs[flag_values] = (
                f"user_id IS NOT NULL AND shared_{rotation} < {prefix_length}"
            )
    grouping_structs = ", ".join(
        f"struct({flag_values}, {is_first})"
        for flag_values, is_first in first_row_exprs.items()
    )
    dimension_cols = named_columns(
        **{
            dimension: f"if({flag}, NULL, {dimension})"
            for flag, dimension in subtotal_flags.items()
        }
    )
    metric_aggs = named_columns(
        sessions="sum(sessions)",
        users="count_if(is_first)",
        orders="sum(orders)",
        conversion_rate_pct=percent("sum(orders)", "sum(sessions)"),
    )
    return (
        user_totals_df.selectExpr(
            "*",
            f"inline(array({grouping_structs})) AS ({', '.join(subtotal_flags)}, is_first)",
        )
        .groupBy(*subtotal_flags, *dimension_cols)
        .agg(*metric_aggs)
    )


def _common_prefix_length_expr(sort_cols: Sequence[str]) -> str:
    """Return SQL counting leading columns that match the user's previous row (-1 if no such row)."""
    window = f"OVER (PARTITION BY user_id ORDER BY {', '.join(sort_cols)})"
    when_clauses = (
        f"WHEN NOT lag({column}) {window} <=> {column} THEN {prefix_length}"
        for prefix_length, column in enumerate(["user_id", *sort_cols], -1)
    )
    return f"CASE {' '.join(when_clauses)} ELSE {len(sort_cols)} END"


def _build_card_calendar(spark: SparkSession, date_range: Period) -> DataFrame:
    """Build a calendar for the range, its months and their baselines (about six rows per day)."""
    periods = [
        ("total", date_range),
        *(("month", month) for month in date_range.months()),
    ]
    rows = (
        (scope, *period, months_back, day)
        for scope, period in periods
        for months_back in (0, *_MONTHS_BACK.values())
        for day in period.moved_back(months_back).days()
    )
    schema = "scope string, period_start date, period_end date, months_back int, session_date date"
    return create_local_df(spark, rows, schema)
