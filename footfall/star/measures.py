"""Shared definitions of all report measures and dimensions over the session-grain table.

Measures weight each row by ``session_count``, which is 1 for a single session and higher for an
aggregate of several. All measures except ``users`` therefore also work on pre-aggregated sessions.
"""

from typing import NamedTuple

from footfall.functions import labels
from footfall.functions.columns import literal, sql_literals
from footfall.functions.numbers import cast_money, sum_money, percent
from footfall.functions.times import month_start
from footfall.rules import Rules

# Monthly reports exclude sessions with a null date.
HAS_DATE = "month_start IS NOT NULL"

_SESSION_COUNT_EXPR = "sum(session_count)"


class Field(NamedTuple):
    """A Spark SQL expression over sessions and the session metrics it depends on."""

    expression: str
    needs: tuple[str, ...] = ()


class PeriodComparison(NamedTuple):
    """A measure's value ``months`` months earlier, or the percentage change from that value."""

    field: Field
    months: int
    as_change: bool


# Period-over-period comparisons shift the period dimensions but not the weekday dimensions.
PERIOD_DIMENSIONS = {
    "session_date",
    "session_year",
    "session_quarter",
    "month_start",
    "month_number",
}
WEEKDAY_DIMENSIONS = {
    "day_name": Field("dayname(session_date)"),
    "day_sort_order": Field("weekday(session_date) + 1"),
    "is_weekend": Field("weekday(session_date) >= 5"),
}

# Multi-valued dimensions: one session can have several pages viewed and products purchased.
PAGE_DIMENSIONS = {name: Field(name) for name in ("page_type", "pageview_url")}
PRODUCT_DIMENSIONS = {name: Field(name) for name in ("product_id", "product_name")}


def get_measures(rules: Rules) -> dict[str, Field]:
    """Return the measures keyed by name. Conversion rates count orders, not converted sessions."""
    is_paid_search = f"traffic_source_type IN ({sql_literals(rules.paid_search)})"
    net_revenue = "sum(revenue_usd) - sum(refunds_usd)"
    measures = {
        "sessions": Field(f"coalesce({_SESSION_COUNT_EXPR}, 0)"),
        "users": Field("count(DISTINCT user_id)"),
        "new_sessions": _count_measure("is_repeat_session = 0"),
        "new_session_pct": _share("is_repeat_session = 0"),
        "repeat_sessions": _count_measure("is_repeat_session = 1"),
        "paid_search_sessions": _count_measure(is_paid_search),
        "paid_search_pct": _share(is_paid_search),
        "pageviews": _sum_measure("pageviews"),
        "pageviews_per_session": _mean_measure("pageviews"),
        "avg_session_seconds": _mean_measure("session_seconds"),
        "bounced_sessions": _count_measure("bounced", "bounced"),
        "bounce_rate_pct": _share("bounced", "bounced"),
        "engaged_sessions": _count_measure("engaged", "engaged"),
        "engagement_rate_pct": _share("engaged", "engaged"),
        "converted_sessions": _count_measure("converted", "converted"),
        "orders": _sum_measure("orders"),
        "conversion_rate_pct": Field(
            percent("sum(orders)", _SESSION_COUNT_EXPR), ("orders",)
        ),
        "order_items": _sum_measure("order_items"),
        "revenue_usd": Field(sum_money("revenue_usd"), ("revenue_usd",)),
        "profit_usd": Field(sum_money("profit_usd"), ("profit_usd",)),
        "refunds_usd": Field(sum_money("refunds_usd"), ("refunds_usd",)),
        "net_revenue_usd": Field(
            cast_money(f"coalesce({net_revenue}, 0)"), ("revenue_usd", "refunds_usd")
        ),
        "net_revenue_per_session": Field(
            f"double({net_revenue}) / {_SESSION_COUNT_EXPR}",
            ("revenue_usd", "refunds_usd"),
        ),
    }
    for device in ("desktop", "mobile"):
        device_filter = f"device_type = {literal(device)}"
        rate = percent(
            f"sum(orders) FILTER (WHERE {device_filter})",
            _count_sessions_expr(device_filter),
        )
        measures[f"{device}_sessions"] = _count_measure(device_filter)
        measures[f"{device}_cvr_pct"] = Field(rate, ("orders",))
    for page in rules.funnel_columns:
        measures[f"{page}_sessions"] = _count_measure(
            f"reached_{page}", f"reached_{page}"
        )
    previous = measures["sessions"]
    for stage in (*rules.funnel_columns, "converted"):
        current = measures[f"{stage}_sessions"]
        drop_off = f"{previous.expression} - {current.expression}"
        dependencies = previous.needs + current.needs
        measures[f"{stage}_step_rate_pct"] = Field(
            percent(current.expression, previous.expression), dependencies
        )
        measures[f"{stage}_drop_off_pct"] = Field(
            percent(drop_off, previous.expression), dependencies
        )
        previous = current
    return measures


def get_comparisons(rules: Rules) -> dict[str, PeriodComparison]:
    """Return each measure's prior-month and prior-year values and percentage changes, by name."""
    comparison_specs = {
        "previous_month": (1, False),
        "prior_year": (12, False),
        "mom_pct": (1, True),
        "py_pct": (12, True),
    }
    return {
        f"{name}_{suffix}": PeriodComparison(measure, *spec)
        for name, measure in get_measures(rules).items()
        for suffix, spec in comparison_specs.items()
    }


def get_dimensions(rules: Rules) -> dict[str, Field]:
    """Return all dimensions available for grouping and filtering measures."""
    single_valued_dimensions = get_session_dimensions(rules) | get_outcome_dimensions(
        rules
    )
    return single_valued_dimensions | PAGE_DIMENSIONS | PRODUCT_DIMENSIONS


def get_session_dimensions(rules: Rules) -> dict[str, Field]:
    """Return the dimensions that need only the session fact table. All dates are session dates."""
    passthrough_columns = (
        "session_date",
        "session_hour",
        "user_id",
        "traffic_source_type",
        "device_type",
        "is_repeat_session",
        "utm_source",
        "utm_campaign",
        "utm_content",
    )
    return {name: Field(name) for name in passthrough_columns} | {
        "session_year": Field("year(session_date)"),
        "session_quarter": Field("quarter(session_date)"),
        "month_start": Field(month_start("session_date")),
        "month_number": Field("month(session_date)"),
        **WEEKDAY_DIMENSIONS,
        "hour_period": Field(labels.hour_period(rules)),
        "hour_period_order": Field(labels.hour_period_order(rules)),
        "session_type": Field(labels.session_type(rules)),
    }


def get_outcome_dimensions(rules: Rules) -> dict[str, Field]:
    """Return the dimensions derived from a session's pageviews and orders."""
    return {
        "landing_url": Field("landing_url", ("landing_url",)),
        "entry_page": Field(labels.entry_page(rules), ("landing_url",)),
        "converted": Field("converted", ("converted",)),
    }


def _count_sessions_expr(condition: str) -> str:
    return f"coalesce(sum(if({condition}, session_count, 0)), 0)"


def _count_measure(condition: str, *dependencies: str) -> Field:
    return Field(_count_sessions_expr(condition), dependencies)


def _share(condition: str, *dependencies: str) -> Field:
    return Field(
        percent(_count_sessions_expr(condition), _SESSION_COUNT_EXPR), dependencies
    )


def _sum_measure(metric_name: str) -> Field:
    return Field(f"coalesce(sum({metric_name}), 0)", (metric_name,))


def _mean_measure(metric_name: str) -> Field:
    return Field(f"sum({metric_name}) / {_SESSION_COUNT_EXPR}", (metric_name,))
