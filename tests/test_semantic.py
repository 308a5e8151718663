"""Tests for the semantic layer: measures, dimensions, slicers, cross-filtering and drill-through."""

from datetime import date
from decimal import Decimal

import pytest

from footfall.reports.conversion import kpi_conversion, kpi_conversion_mom_py
from footfall.reports.traffic import kpi_traffic_mom_py, paid_search_share_trend
from footfall.rules import DEFAULT_RULES, Rules
from footfall.star import measures as catalogue
from footfall.star.measures import Field
from footfall.star.model import Star, open_star
from footfall.star.rollup import get_metric_names, roll_up
from footfall.star.semantic import Slicers, query_measures, drill_through
from tests.support import assert_same_rows, at, collect_sorted_rows, write_shop_tables

MAY = at("2014-05-31 23:59:59")
JUNE = at("2014-06-01 00:00:00")


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Return a star where session 1 has two next-day orders, 2 has one order and 3 bounces."""
    shop = write_shop_tables(
        tmp_path_factory.mktemp("shop"),
        website_sessions=[
            (1, MAY, 10, 0, "gsearch", "ad", None, "Mobile"),
            (1, MAY, 10, 0, "gsearch", "ad", None, "Mobile"),
            (2, JUNE, 10, 1, None, None, None, "desktop"),
            (3, JUNE, 11, 0),
        ],
        website_pageviews=[
            (1, MAY, 1, "/home"),
            (2, JUNE, 1, "/cart"),
            (3, JUNE, 1, "/cart"),
            (4, JUNE, 2, "/lander-1"),
            (5, JUNE, 2, "/billing"),
            (6, JUNE, 3, "/home"),
        ],
        shop_orders=[
            (1, JUNE, 1, 10, 100, 2, Decimal(30), Decimal(12)),
            (2, JUNE, 1, 10, 100, 1, Decimal(10), Decimal(4)),
            (3, JUNE, 2, 10, 200, 1, Decimal(20), Decimal(8)),
        ],
        order_items=[
            (1, JUNE, 1, 100, 1, Decimal(10), Decimal(4)),
            (2, JUNE, 1, 200, 0, Decimal(20), Decimal(8)),
            (3, JUNE, 2, 100, 1, Decimal(10), Decimal(4)),
            (4, JUNE, 3, 200, 1, Decimal(20), Decimal(8)),
        ],
        order_item_refunds=[(1, JUNE, 2, 1, Decimal(5)), (2, JUNE, 2, 1, Decimal(1))],
        products=[(100, MAY, "Kite"), (200, MAY, "Drum")],
    )
    return open_star(spark, shop)


def test_orders_are_attributed_to_session_date(star):
    may = Slicers(start=date(2014, 5, 1), end=date(2014, 5, 31))
    count_measures = ["sessions", "pageviews", "orders", "order_items"]
    measures = [*count_measures, "conversion_rate_pct", "net_revenue_usd"]
    assert collect_sorted_rows(query_measures(star, measures, slicers=may)) == [
        (1, 3, 2, 3, 200.0, 34)
    ]


def test_product_dimension_uses_item_level_revenue_and_refunds(star):
    result_df = query_measures(
        star, ["sessions", "orders", "revenue_usd", "refunds_usd"], by=["product_name"]
    )
    assert collect_sorted_rows(result_df) == [
        ("Drum", 2, 2, 40, 6),
        ("Kite", 1, 2, 20, 0),
    ]


def test_session_matching_multiple_slicer_values_is_counted_once(star):
    slicers = Slicers(product_name=["Kite", "Drum"], page_type=["home", "cart"])
    result_df = query_measures(
        star, ["sessions", "pageviews", "orders", "revenue_usd"], slicers=slicers
    )
    assert collect_sorted_rows(result_df) == [(1, 3, 2, 40)]


def test_page_dimension_filters_pageviews_without_changing_bounce_status(star):
    result_df = query_measures(
        star, ["sessions", "pageviews", "bounced_sessions"], by=["page_type"]
    )
    assert collect_sorted_rows(result_df) == [
        ("billing", 1, 1, 0),
        ("cart", 1, 2, 0),
        ("home", 2, 2, 1),
        ("lander", 1, 1, 0),
    ]


def test_slicer_matches_null_only_when_selected(star):
    result_df = query_measures(
        star, ["sessions"], ["entry_page"], Slicers(device_type=["desktop", None])
    )
    assert collect_sorted_rows(result_df) == [("Home", 1), ("Lander 1", 1)]
    assert collect_sorted_rows(
        query_measures(star, ["sessions"], slicers=Slicers(device_type=[]))
    ) == [(0,)]


def test_supports_custom_measures(star):
    custom_measures = {
        "deep_visits": Field("count_if(pageviews >= 3)", needs=("pageviews",))
    }
    assert collect_sorted_rows(query_measures(star, custom_measures)) == [(1,)]


def test_rejects_unknown_measure_and_scalar_slicer_value(star):
    with pytest.raises(ValueError, match="Choose from"):
        query_measures(star, ["sesions"])
    with pytest.raises(TypeError):
        Slicers(device_type="mobile")


@pytest.mark.parametrize(
    ("slicers", "ids"),
    [
        (Slicers(device_type=["desktop"]), [[2], [4, 5], [3], [4], []]),
        (
            Slicers(end=date(2014, 5, 31)),
            [[1, 1], [1, 2, 3], [1, 2], [1, 2, 3], [1, 2]],
        ),
        (Slicers(product_name=["Kite"]), [[1, 1], [1, 2, 3], [1, 2], [1, 3], []]),
        (
            Slicers(product_id=[200], page_type=["cart"]),
            [[1, 1], [2, 3], [1], [2], [1, 2]],
        ),
    ],
)
def test_drill_through_propagates_filters_to_related_tables(star, slicers, ids):
    sliced = drill_through(star, slicers)
    tables = [
        sliced.sessions,
        sliced.pageviews,
        sliced.orders,
        sliced.items,
        sliced.refunds,
    ]
    assert [[row[0] for row in collect_sorted_rows(table)] for table in tables] == ids


def test_report_on_sliced_star_matches_measure_query(strained, awkward_shop):
    star = open_star(strained, awkward_shop)
    slicers = Slicers(start=date(2013, 1, 1), entry_page=["Home", None])
    kpi_df = kpi_conversion(strained, drill_through(star, slicers))
    assert_same_rows(
        kpi_df.collect(),
        query_measures(star, kpi_df.columns, slicers=slicers).collect(),
    )


def test_precomputed_rollup_matches_base_tables_for_all_measures_and_dimensions(star):
    rollup_star = Star(
        star.table, rollup=roll_up(star, get_metric_names(DEFAULT_RULES))
    )
    measures = catalogue.get_measures(DEFAULT_RULES)
    dimensions = catalogue.get_dimensions(DEFAULT_RULES)
    actual, expected = (
        query_measures(s, [*measures], [*dimensions]).collect()
        for s in (rollup_star, star)
    )
    assert len(actual) == 6
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "report", [kpi_traffic_mom_py, kpi_conversion_mom_py, paid_search_share_trend]
)
def test_kpis_sliced_to_one_year_keep_prior_year_comparison(
    spark, generated_shop, report
):
    full_star = open_star(spark, generated_shop)
    rollup_star = Star(full_star.table, rollup=roll_up(full_star))
    sliced = drill_through(rollup_star, Slicers(date(2014, 1, 1), date(2014, 12, 31)))
    expected = report(spark, full_star).filter("year(month_start) = 2014").collect()
    assert any(row[-1] is not None for row in expected)
    assert_same_rows(report(spark, sliced).collect(), expected)


def test_prior_period_measures_respect_dimensions_and_slicers(star):
    june = Slicers(start=JUNE.date())
    measures = ["sessions_previous_month", "orders_mom_pct"]
    assert collect_sorted_rows(
        query_measures(star, [*measures, "users_prior_year"], slicers=june)
    ) == [(1, -50, None)]
    assert collect_sorted_rows(query_measures(star, measures, ["user_id"], june)) == [
        (10, 1, -50),
        (11, None, None),
    ]
    # The only May session falls on a Saturday; the June sessions fall on a Sunday.
    sundays = Slicers(month_number=[6], day_name=["Sun"])
    weekends = Slicers(month_number=[6], is_weekend=[True])
    assert [
        query_measures(star, measures, slicers=s).first()[0]
        for s in (sundays, weekends)
    ] == [None, 1]


def test_funnel_rates_are_available_as_measures(star):
    result_df = query_measures(
        star, ["product_drop_off_pct", "converted_step_rate_pct"], ["device_type"]
    )
    assert collect_sorted_rows(result_df) == [
        ("desktop", 100, 100),
        ("mobile", 100, None),
        (None, 100, None),
    ]


@pytest.mark.parametrize(
    ("rules", "engaged"),
    [
        (Rules(), 2),
        (Rules(engaged_from_pageviews=4), 0),
        (Rules(engaged_from_pageviews=4, engaged_from_seconds=1), 1),
    ],
)
def test_rule_thresholds_determine_engaged_and_bounced_sessions(star, rules, engaged):
    result_df = query_measures(
        Star(star.table, rules), ["engaged_sessions", "bounced_sessions"]
    )
    assert collect_sorted_rows(result_df) == [(engaged, 3 - engaged)]
