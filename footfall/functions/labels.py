"""SQL expressions that label sessions and pageviews using the shop's business rules."""

from footfall.functions.columns import case_when, literal
from footfall.rules import OTHER, PageRule, Rules, SourceRule


def traffic_source(rules: Rules) -> str:
    """Derive a session's channel from ``utm_source``, ``utm_campaign`` and ``http_referer``."""
    return case_when(
        ((_source_condition(rule), rule.label) for rule in rules.sources), OTHER
    )


def page_type(rules: Rules) -> str:
    """Map ``pageview_url`` to its page type."""
    return case_when(
        ((_page_condition(rule), rule.label) for rule in rules.pages), OTHER
    )


def session_type(rules: Rules) -> str:
    """Map ``is_repeat_session`` to its label, or null for an unknown flag value."""
    return case_when(
        (f"is_repeat_session = {flag}", label) for flag, label in rules.session_types
    )


def entry_page(rules: Rules) -> str:
    """Map ``landing_url`` to its entry page label, or null if there is no exact match."""
    return case_when(
        (f"landing_url = {literal(url)}", label) for url, label in rules.entry_pages
    )


def hour_period(rules: Rules) -> str:
    """Map ``session_hour`` to its time-of-day period."""
    periods = reversed(rules.hour_periods)
    return case_when((f"session_hour >= {start}", label) for start, label in periods)


def hour_period_order(rules: Rules) -> str:
    """Map ``session_hour`` to the 1-based sort order of its time-of-day period."""
    periods = reversed(list(enumerate(rules.hour_periods, 1)))
    return case_when(
        (f"session_hour >= {start}", ordinal) for ordinal, (start, _) in periods
    )


def _source_condition(rule: SourceRule) -> str:
    comparison = (
        "IS NULL" if rule.utm_source is None else f"= {literal(rule.utm_source)}"
    )
    predicates = [f"utm_source {comparison}"]
    for column, is_set in (
        ("utm_campaign", rule.has_campaign),
        ("http_referer", rule.has_referer),
    ):
        if is_set is not None:
            predicates.append(
                f"{column} IS NOT NULL" if is_set else f"{column} IS NULL"
            )
    return " AND ".join(predicates)


def _page_condition(rule: PageRule) -> str:
    url_literal = literal(rule.text)
    if rule.exact:
        return f"pageview_url = {url_literal}"
    return f"{'startswith' if rule.prefix else 'contains'}(pageview_url, {url_literal})"
