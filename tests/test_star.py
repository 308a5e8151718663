"""Tests for the star schema's classification rules, dimensions, facts and build."""

from dataclasses import replace
from datetime import date

import pytest

from footfall.errors import CheckFailed
from footfall.functions.numbers import rounded_percent
from footfall.plans.build import build_star
from footfall.quality.raw import check_raw_layer, dq_date_range, dq_preview
from footfall.quality.star import validate_star
from footfall.reports.funnel import funnel_overall, funnel_strict
from footfall.reports.traffic import paid_search_share_trend
from footfall.rules import DEFAULT_RULES, PageRule, SourceRule
from footfall.sources.layer import Layer
from footfall.sources.schemas import RAW_TABLES
from footfall.star import facts
from footfall.star.dimensions import (
    build_date_dimension,
    dim_product,
    build_lookup_tables,
)
from footfall.star.model import open_star
from tests.support import at, collect_sorted_rows, write_shop_tables


def test_classifies_traffic_sources(spark, tmp_path):
    cases = {
        ("gsearch", "brand", None): "paid_gsearch",
        ("gsearch", "", None): "paid_gsearch",
        ("gsearch", None, "site"): "other",
        ("GSearch", "brand", None): "other",
        ("bsearch", "brand", None): "paid_bsearch",
        ("socialbook", None, None): "paid_social",
        (None, "brand", "site"): "organic_search",
        (None, None, None): "direct",
        ("", None, None): "other",
    }
    columns = ["website_session_id", "utm_source", "utm_campaign", "http_referer"]
    sessions = [
        dict(zip(columns, (session_id, *case))) for session_id, case in enumerate(cases)
    ]
    fact_df = facts.fact_website_sessions(
        spark, write_shop_tables(tmp_path, website_sessions=sessions)
    )
    assert [row[-1] for row in collect_sorted_rows(fact_df)] == list(cases.values())


def test_page_type_uses_first_matching_rule(spark, tmp_path):
    cases = {
        "/home": "home",
        "/home/": "other",
        "/lander-products": "lander",
        "/cart?back=/products": "product",
        "/CART": "other",
        "/help/shipping-times": "shipping",
        "/billing-2": "billing",
        "/thank-you": "thank_you",
        None: "other",
    }
    pageviews = [(pageview_id, None, 1, url) for pageview_id, url in enumerate(cases)]
    fact_df = facts.fact_pageviews(
        spark, write_shop_tables(tmp_path, website_pageviews=pageviews)
    )
    assert dict(fact_df.select("pageview_url", "page_type").collect()) == cases


def test_page_order_breaks_ties_by_id_and_sorts_null_timestamps_last(spark, tmp_path):
    early = at("2014-01-01 10:00")
    late = at("2014-01-01 11:00")
    pageviews = [
        (1, None, 7, "/a"),
        (2, late, 7, "/b"),
        (4, early, 7, "/c"),
        (3, early, 7, "/d"),
    ]
    shop = write_shop_tables(tmp_path, website_pageviews=[*pageviews, pageviews[-1]])
    columns = ["page_order", "pageview_url", "is_first_pageview"]
    fact_df = facts.fact_pageviews(spark, shop).select(columns)
    assert collect_sorted_rows(fact_df) == [
        (1, "/d", 1),
        (2, "/d", 0),
        (3, "/c", 0),
        (4, "/b", 0),
        (5, "/a", 0),
    ]


def test_date_dimension(spark):
    days = {
        row.date_key: tuple(row)[1:] for row in build_date_dimension(spark).collect()
    }
    assert (len(days), min(days), max(days)) == (1827, 20120101, 20161231)
    assert days[20120101] == (date(2012, 1, 1), 2012, 1, 1, "Jan", 1, "Sun", 7, True)
    assert days[20160229] == (date(2016, 2, 29), 2016, 1, 2, "Feb", 29, "Mon", 1, False)


def test_lookup_tables(spark):
    lookups = {
        name: collect_sorted_rows(df) for name, df in build_lookup_tables(spark).items()
    }
    assert len(lookups["dim_hour"]) == 24
    assert lookups["dim_hour"][5:7] == [(5, "Night", 1), (6, "Morning", 2)]
    assert lookups["session_legend"] == [(0, "New Session"), (1, "Repeat Session")]
    assert lookups["funnel_stages"][::5] == [(1, "Entry", None), (6, "Converted", None)]
    assert lookups["lander_stages"][::5] == [
        (1, "/home", "Home"),
        (6, "/lander-5", "Lander 5"),
    ]


def test_percentages_round_half_up(spark):
    percent_exprs = [
        rounded_percent(*counts)
        for counts in [("201", "20000"), ("1", "3"), ("1", "0")]
    ]
    assert tuple(spark.range(1).selectExpr(*percent_exprs).first()) == (
        1.01,
        33.33,
        None,
    )


def test_month_calculations_use_calendar_boundaries_and_include_gaps(spark, tmp_path):
    days = ["2012-03-19", "2014-03-01", "2015-01-31", "2015-03-18"]
    sessions = [
        (session_id, at(day), 1, 0, "gsearch", "ad")
        for session_id, day in enumerate(days)
    ]
    shop = write_shop_tables(tmp_path, website_sessions=sessions)
    assert dq_date_range(spark, shop).filter("months_covered = 36").count() == 1
    assert collect_sorted_rows(paid_search_share_trend(spark, shop))[-1][-2:] == (
        None,
        0.0,
    )


def test_supports_custom_source_page_and_funnel_rules(spark, tmp_path):
    rules = replace(
        DEFAULT_RULES,
        sources=(SourceRule("friend's link", "o'neill\\"),),
        pages=(PageRule("basket", "korb"), PageRule("pay-now", "kasse")),
        funnel=(("basket", "Basket"), ("pay-now", "Payment")),
    )
    shop = write_shop_tables(
        tmp_path,
        website_sessions=[(1, None, 1, 0, "o'neill\\"), (2,)],
        website_pageviews=[(1, None, 1, "/kasse"), (2, None, 1, "/warenkorb")],
    )
    star = open_star(spark, shop, rules)
    assert collect_sorted_rows(star.sessions.select("traffic_source_type")) == [
        ("friend's link",),
        ("other",),
    ]
    assert [row[1:3] for row in collect_sorted_rows(funnel_overall(spark, star))] == [
        ("Entry", 2),
        ("Basket", 1),
        ("Payment", 1),
        ("Converted", 0),
    ]
    assert [row[2] for row in collect_sorted_rows(funnel_strict(spark, star))] == [
        2,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize("partition_by_day", [False, True])
def test_built_star_tables_and_reports_match_source(
    spark, awkward_shop, tmp_path, partition_by_day
):
    star_path = str(tmp_path)
    build_star(spark, awkward_shop, star_path, partition_by_day=partition_by_day)
    layer = Layer(spark, star_path)
    for build_table in (
        dim_product,
        facts.fact_website_sessions,
        facts.fact_pageviews,
        facts.fact_orders,
        facts.fact_order_items,
        facts.fact_refunds,
    ):
        assert collect_sorted_rows(
            layer.read(build_table.__name__)
        ) == collect_sorted_rows(build_table(spark, awkward_shop))
    for report in (validate_star, funnel_strict):
        assert collect_sorted_rows(report(spark, star_path)) == collect_sorted_rows(
            report(spark, awkward_shop)
        )


def test_build_that_loses_rows_is_not_published(
    spark, awkward_shop, empty_shop, tmp_path, monkeypatch
):
    build_star(spark, empty_shop, str(tmp_path))
    refund_facts = facts.refund_facts
    monkeypatch.setattr(
        facts, "refund_facts", lambda refunds: refund_facts(refunds).distinct()
    )
    with pytest.raises(CheckFailed, match="fact_refunds"):
        build_star(spark, awkward_shop, str(tmp_path))
    assert open_star(spark, str(tmp_path)).sessions.isEmpty()


def test_strict_raw_check_raises_only_on_failure(spark, awkward_shop, empty_shop):
    assert check_raw_layer(spark, empty_shop, strict=True).count() == 27
    with pytest.raises(CheckFailed, match="shop_orders.order_id"):
        check_raw_layer(spark, awkward_shop, strict=True)


def test_previews_are_written_with_all_columns(spark, awkward_shop, tmp_path):
    dq_preview(spark, awkward_shop, str(tmp_path))
    for table in RAW_TABLES:
        preview_df = Layer(spark, tmp_path).read(table.name)
        assert (preview_df.schema, preview_df.count()) == (table.schema, 5)
