"""Query measures by any dimensions and slicers, and drill through to the underlying fact rows.

Sessions are the central fact. Session filters propagate to their pageviews and orders, and on to
items and refunds, regardless of those rows' dates. Page and product filters propagate in reverse:
they select the sessions that viewed the page or bought the product, and restrict pageviews, or
orders and amounts, to that page or product.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date, timedelta
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import literal, named_columns, is_in_null_safe
from footfall.functions.numbers import percent
from footfall.operators.frames import (
    combine_single_row_dfs,
    union_all,
    deduplicate_by_key,
)
from footfall.operators.lookups import build_id_range_filter
from footfall.operators.periods import compare_periods, lag_months_expr
from footfall.operators.skew import salted_join
from footfall.star import measures as catalogue
from footfall.star import model
from footfall.star.facts import SESSION_ID
from footfall.star.measures import (
    HAS_DATE,
    PAGE_DIMENSIONS,
    PERIOD_DIMENSIONS,
    PRODUCT_DIMENSIONS,
    WEEKDAY_DIMENSIONS,
    Field,
)
from footfall.star.model import Star
from footfall.star.rollup import ORDER_METRICS, sum_refunds_by, roll_up


class Slicers:
    """An inclusive session date range and the selected values for any dimensions.

    ``Slicers(start=date(2014, 1, 1), device_type=["mobile"], entry_page=["Home", None])`` keeps the
    sessions that meet all three conditions. Nulls match only when None is selected.
    """

    def __init__(
        self, start: date | None = None, end: date | None = None, **picks: Collection
    ):
        if any(isinstance(values, str) for values in picks.values()):
            raise TypeError(
                "Pick a list of values for each dimension, not a single text"
            )
        self.start = start
        self.end = end
        self.picks = picks

    def keep_dates(self, sessions: DataFrame) -> DataFrame:
        """Filter sessions to the date range."""
        if self.start:
            sessions = sessions.filter(f"session_date >= {literal(self.start)}")
        if self.end:
            sessions = sessions.filter(f"session_date <= {literal(self.end)}")
        return sessions

    def keep_picked(self, df: DataFrame, dimensions: Mapping[str, Field]) -> DataFrame:
        """Filter rows to the selected values of each given dimension that has a selection."""
        for name, field in dimensions.items():
            if name in self.picks:
                df = df.filter(is_in_null_safe(field.expression, self.picks[name]))
        return df


NO_SLICERS = Slicers()


class _SlicedStar(Star):
    """A filtered star that retains its source, so comparisons can read outside its date range."""

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        source_star: Star,
        slicers: Slicers,
    ):
        super().__init__(open_table, source_star.rules)
        self.whole, self.slicers = source_star, slicers


def query_measures(
    star: Star,
    measures: Sequence[str] | Mapping[str, str | Field],
    by: Sequence[str] = (),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute the measures for each combination of the ``by`` dimensions that has sessions.

    Measures are catalogue names, or a mapping from output columns to catalogue names or custom
    fields. A name may end in ``_previous_month``, ``_prior_year``, ``_mom_pct`` or ``_py_pct``.
    The prior-period value covers the row's own dates shifted back, even if they fall outside the
    date slicer, and is null if those dates had no sessions.
    """
    if not isinstance(measures, Mapping):
        measures = {name: name for name in measures}
    known_measures = catalogue.get_measures(star.rules)
    comparisons = catalogue.get_comparisons(star.rules)
    fields = {}
    columns = {}
    prior_columns_by_lag = defaultdict(dict)
    for index, (column, measure) in enumerate(measures.items()):
        current, prior = f"_now_{index}", f"_before_{index}"
        if comparison := isinstance(measure, str) and comparisons.get(measure):
            fields[current], prior_columns_by_lag[comparison.months][prior] = (
                comparison.field,
                current,
            )
            pct_change = percent(f"{current} - {prior}", prior)
            columns[column] = pct_change if comparison.as_change else prior
        else:
            fields[current] = (
                measure
                if isinstance(measure, Field)
                else _get_field(known_measures, measure)
            )
            columns[column] = current

    df = _aggregate(star, fields, by, slicers)
    # When grouping by whole months with no period filter, the result already has the prior values.
    can_use_lag = (
        "month_start" in by
        and "session_date" not in by
        and not _has_period_filter(star, slicers)
    )
    for months, prior_columns in prior_columns_by_lag.items():
        if can_use_lag:
            partition_by = ", ".join(
                name for name in by if name not in PERIOD_DIMENSIONS
            )
            lags = {
                prior: lag_months_expr(current, months, partition_by)
                for prior, current in prior_columns.items()
            }
            df = df.select("*", *named_columns(**lags))
        else:
            prior_fields = {
                prior: fields[current] for prior, current in prior_columns.items()
            }
            df = _join_prior_period(
                df, *_shift_months_forward(star, slicers, months), prior_fields, by
            )
    return df.select(*by, *named_columns(**columns))


def query_measures_by_calendar(
    star: Star,
    measures: Mapping[str, str],
    calendar: DataFrame,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute the measures for custom, possibly overlapping periods in a single pass.

    ``calendar`` has one row per period and ``session_date``; its other columns identify the period.
    Periods without sessions are included, with counts of 0 and null rates.
    """
    known_measures = catalogue.get_measures(star.rules)
    fields = {
        column: _get_field(known_measures, measure)
        for column, measure in measures.items()
    }
    metrics = {metric for field in fields.values() for metric in field.needs}
    aggregates = named_columns(
        **{column: field.expression for column, field in fields.items()}
    )
    sessions = _select_sessions(_push_down_filters(star, slicers), (), metrics, slicers)
    periods = calendar.drop("session_date")
    df = union_all(
        [sessions.join(calendar, "session_date"), periods], fill_missing=True
    )
    return df.groupBy(periods.columns).agg(*aggregates)


def build_monthly_cards(star: Star, cards: Mapping[str, str]) -> DataFrame:
    """Return one row per month and KPI card, with month-over-month and year-over-year changes."""
    measures = {
        f"{card}{suffix}": f"{measure}{suffix}"
        for card, measure in cards.items()
        for suffix in ("", "_previous_month", "_prior_year")
    }
    return compare_periods(
        query_measures(star, measures, ["month_start"]).filter(HAS_DATE), list(cards)
    )


def drill_through(star: Star, slicers: Slicers) -> Star:
    """Return the star with its fact tables filtered by the slicers. Any report can run on it."""
    source_star, star = star, _push_down_filters(star, slicers)
    sessions = _select_sessions(star, (), (), slicers)
    has_product_filter = bool(slicers.picks.keys() & PRODUCT_DIMENSIONS)

    def open_table(name: str) -> DataFrame:
        df = star.table(name)
        match name:
            case model.FACT_SESSIONS:
                return _semi_join_parents(df, sessions, SESSION_ID)
            case model.FACT_PAGEVIEWS:
                pageviews = slicers.keep_picked(df, PAGE_DIMENSIONS)
                return _semi_join_parents(pageviews, sessions, SESSION_ID)
            case model.FACT_ORDERS:
                if has_product_filter:
                    df = _semi_join_parents(
                        df, _filter_items(star, star.items, slicers), "order_id"
                    )
                return _semi_join_parents(df, sessions, SESSION_ID)
            case model.FACT_ITEMS:
                items = _filter_items(star, df, slicers).select(df.columns)
                return _semi_join_parents(items, sliced_star.orders, "order_id")
            case model.FACT_REFUNDS if has_product_filter:
                return _semi_join_parents(df, sliced_star.items, "order_item_id")
            case model.FACT_REFUNDS:
                return _semi_join_parents(df, sliced_star.orders, "order_id")
        return df

    sliced_star = _SlicedStar(open_table, source_star, slicers)
    return sliced_star


def _aggregate(
    star: Star, fields: dict[str, Field], by: Sequence[str], slicers: Slicers
) -> DataFrame:
    metrics = {metric for field in fields.values() for metric in field.needs}
    aggregates = named_columns(
        **{column: field.expression for column, field in fields.items()}
    )
    sessions = _select_sessions(_push_down_filters(star, slicers), by, metrics, slicers)
    return sessions.groupBy(*by).agg(*aggregates)


def _has_period_filter(star: Star, slicers: Slicers) -> bool:
    """Return whether these slicers, or any already applied to the star, filter by period."""
    if slicers.start or slicers.end or slicers.picks.keys() & PERIOD_DIMENSIONS:
        return True
    return isinstance(star, _SlicedStar) and _has_period_filter(
        star.whole, star.slicers
    )


def _shift_months_forward(
    star: Star, slicers: Slicers, months: int
) -> tuple[Star, Slicers]:
    """Shift session dates forward by ``months``; return that star and the slicers still to apply.

    Sessions shifted past the last month with data are dropped. Weekday columns are computed before
    the shift, so sessions keep their original weekdays and are filtered on those.
    """
    weekdays = named_columns(
        **{name: field.expression for name, field in WEEKDAY_DIMENSIONS.items()}
    )
    # A padded range on the stored date still lets the scan skip most files.
    start = slicers.start and slicers.start - timedelta(31 * months + 3)
    end = slicers.end and slicers.end - timedelta(28 * months - 3)

    def shift_dates(sessions: DataFrame) -> DataFrame:
        dated_sessions = Slicers(start, end).keep_dates(
            sessions.filter("session_date IS NOT NULL")
        )
        shifted_date = F.add_months("session_date", months)
        last_day = sessions.agg(F.expr("last_day(max(session_date))")).scalar()
        sessions_in_range = dated_sessions.filter(shifted_date <= last_day).select(
            "*", *weekdays
        )
        return sessions_in_range.withColumn("session_date", shifted_date)

    if isinstance(star, _SlicedStar):
        shifted_star = drill_through(
            *_shift_months_forward(star.whole, star.slicers, months)
        )
    else:
        shifted_star = star.with_sessions(shift_dates)
    weekday_fields = {name: Field(name) for name in WEEKDAY_DIMENSIONS}
    remaining_filters = {
        name: values
        for name, values in slicers.picks.items()
        if name not in weekday_fields
    }
    filtered_star = shifted_star.with_sessions(
        lambda sessions: slicers.keep_picked(sessions, weekday_fields)
    )
    return filtered_star, Slicers(slicers.start, slicers.end, **remaining_filters)


def _join_prior_period(
    df: DataFrame,
    star: Star,
    slicers: Slicers,
    fields: dict[str, Field],
    by: Sequence[str],
) -> DataFrame:
    """Aggregate the fields on a date-shifted star and left join them on the ``by`` dimensions."""
    prior_df = _aggregate(
        star, fields | {"_rows": Field("count(*)")}, by, slicers
    ).filter("_rows > 0")
    if not by:
        return combine_single_row_dfs([df, prior_df.drop("_rows")])
    join_key = f"struct({', '.join(by)}) AS _key"
    prior_values = prior_df.selectExpr(join_key, *fields)
    return df.selectExpr("*", join_key).join(prior_values, "_key", "left").drop("_key")


def _get_field(fields: dict[str, Field], name: str) -> Field:
    if name not in fields:
        raise ValueError(
            f"Unknown name {name!r}. Choose from: {', '.join(sorted(fields))}"
        )
    return fields[name]


def _semi_join_parents(df: DataFrame, parents: DataFrame, join_key: str) -> DataFrame:
    return salted_join(
        df, parents.select(join_key).distinct(), join_key, "left_semi"
    ).select(df.columns)


def _push_down_filters(star: Star, slicers: Slicers) -> Star:
    """Push slicers that need no join down to the scans to enable Parquet data skipping.

    Session ids mostly increase over time, so a date filter also limits the pageview and order scans
    to the id ranges of the matching sessions. The joins still determine which rows are included.
    """
    session_table = model.FACT_SESSIONS if star.rollup is None else model.SESSION_TABLE
    sessions = slicers.keep_dates(star.sessions if star.rollup is None else star.rollup)
    filtered_sessions = slicers.keep_picked(
        sessions, catalogue.get_session_dimensions(star.rules)
    )
    star = star.with_tables({session_table: filtered_sessions})
    if not (slicers.start or slicers.end):
        return star
    get_id_filter = cache(lambda: build_id_range_filter(sessions, SESSION_ID))

    def open_table(name: str) -> DataFrame:
        is_session_child = name in (model.FACT_PAGEVIEWS, model.FACT_ORDERS)
        return (
            star.table(name).filter(get_id_filter())
            if is_session_child
            else star.table(name)
        )

    return Star(open_table, star.rules, star.rollup)


def _select_sessions(
    star: Star, by: Sequence[str], metrics: Iterable[str], slicers: Slicers
) -> DataFrame:
    """Return the selected sessions of a prefiltered star, with their metrics and grouping columns.

    The grain is one row per session, or per session and page or product when grouping by those.
    """
    known_dimensions = catalogue.get_dimensions(star.rules)
    used_dimensions = {
        name: _get_field(known_dimensions, name) for name in [*by, *slicers.picks]
    }
    metrics = {
        *metrics,
        *(metric for field in used_dimensions.values() for metric in field.needs),
    }
    details = []
    if used_dimensions.keys() & PAGE_DIMENSIONS:
        details.append((_aggregate_page_metrics(star, by, slicers), star.pageviews))
    if used_dimensions.keys() & PRODUCT_DIMENSIONS:
        details.append((_aggregate_product_metrics(star, by, slicers), star.orders))

    sessions = roll_up(
        star, metrics.difference(*(detail_df.columns for detail_df, _ in details))
    )
    for detail_df, fact_df in details:
        parents = sessions.drop(
            *(name for name in detail_df.columns if name != SESSION_ID)
        )
        sessions = salted_join(
            detail_df, parents, SESSION_ID, "inner", sample_from=fact_df
        )

    sessions = slicers.keep_picked(
        sessions, catalogue.get_outcome_dimensions(star.rules)
    )
    required_columns = {name: used_dimensions[name].expression for name in by} | {
        "session_count": "1L"
    }
    missing_columns = {
        name: expr
        for name, expr in required_columns.items()
        if name not in sessions.columns
    }
    return sessions.select("*", *named_columns(**missing_columns))


def _aggregate_page_metrics(
    star: Star, by: Sequence[str], slicers: Slicers
) -> DataFrame:
    return (
        slicers.keep_picked(star.pageviews, PAGE_DIMENSIONS)
        .groupBy(SESSION_ID, *(name for name in by if name in PAGE_DIMENSIONS))
        .agg(*named_columns(pageviews="count(DISTINCT website_pageview_id)"))
    )


def _filter_items(star: Star, items: DataFrame, slicers: Slicers) -> DataFrame:
    items_with_products = items.join(
        deduplicate_by_key(star.products), "product_id", "left"
    )
    return slicers.keep_picked(items_with_products, PRODUCT_DIMENSIONS)


def _aggregate_product_metrics(
    star: Star, by: Sequence[str], slicers: Slicers
) -> DataFrame:
    """Aggregate order metrics by session and product, counting only that product's line items."""
    product_columns = [name for name in by if name in PRODUCT_DIMENSIONS]
    refunds = sum_refunds_by(star, "order_item_id")
    items = deduplicate_by_key(star.items).join(refunds, "order_item_id", "left")
    item_aggregates = named_columns(
        items="count(*)",
        order_revenue_usd="sum(item_revenue_usd)",
        order_profit_usd="sum(item_profit_usd)",
        refunded_usd="sum(refunded_usd)",
    )
    return (
        _filter_items(star, items, slicers)
        .groupBy("order_id", *product_columns)
        .agg(*item_aggregates)
        .join(
            deduplicate_by_key(star.orders).select("order_id", SESSION_ID), "order_id"
        )
        .groupBy(SESSION_ID, *product_columns)
        .agg(
            *named_columns(
                **{name: metric.aggregate for name, metric in ORDER_METRICS.items()}
            )
        )
    )
