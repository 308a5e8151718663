"""Tests for trend reports, using datasets with known expected results."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from footfall.reports import trends
from footfall.reports.commerce import refund_maturity
from footfall.reports.conversion import kpi_conversion_mom_py
from footfall.reports.navigation import visits_by_inactivity
from tests.support import at, collect_sorted_rows, write_shop_tables

MONDAY = at("2014-03-03 12:00")


@pytest.mark.parametrize("monday", [MONDAY, at("2024-03-04 12:00")])
def test_detects_outage_dip_and_peak_but_not_weekends_or_isolated_dates(
    spark, tmp_path, monday
):
    daily_counts = {day: 20 if day % 7 > 4 else 100 for day in range(70)} | {
        10: 0,
        23: 30,
        33: 90,
    }
    daily_counts |= {-9_000: 1, -4: 1, 75: 1}
    timestamps = [
        monday + timedelta(day)
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    shop = write_shop_tables(tmp_path, website_sessions=enumerate(timestamps))
    assert collect_sorted_rows(trends.traffic_anomalies(spark, shop)) == [
        (monday.date() + timedelta(10), 0, 100, "outage"),
        (monday.date() + timedelta(23), 30, 100, "dip"),
        (monday.date() + timedelta(33), 90, 20, "peak"),
    ]


def test_mix_and_rate_effects_sum_to_conversion_rate_change(spark, generated_shop):
    effects_by_month = defaultdict(float)
    for row in trends.conversion_change_causes(spark, generated_shop).collect():
        effects_by_month[row.month_start] += row.mix_points + row.rate_points
    kpi_df = kpi_conversion_mom_py(spark, generated_shop).filter(
        "measure = 'conversion_rate_pct'"
    )
    changes_df = kpi_df.selectExpr(
        "month_start", "measure_value - previous_month"
    ).dropna()
    assert effects_by_month == pytest.approx(dict(changes_df.collect()), abs=1e-9)


def test_post_launch_period_starts_on_launch_day(spark, tmp_path):
    sessions = enumerate(
        MONDAY + timedelta(day, hours=-6) for day in (-3, -2, -1, 0, 2)
    )
    shop = write_shop_tables(
        tmp_path,
        products=[(9, MONDAY, "Kite")],
        website_sessions=sessions,
        shop_orders=[
            {"order_id": 1, "website_session_id": 3, "price_usd": Decimal(30)}
        ],
    )
    actual = collect_sorted_rows(trends.product_launch_impact(spark, shop, days=2))
    assert actual == [(9, "Kite", MONDAY.date(), 2, 2, 0, 0, 1, 1, 100, 30)]


def test_refund_maturity_uses_first_refund_per_item(spark, tmp_path):
    refunds = [
        (1, MONDAY + timedelta(7), 1),
        (2, MONDAY + timedelta(9), 1),
        (3, None, 2),
    ]
    shop = write_shop_tables(
        tmp_path, order_items=[(1, MONDAY), (2, MONDAY)], order_item_refunds=refunds
    )
    assert collect_sorted_rows(refund_maturity(spark, shop, (6, 7, 9))) == [
        (date(2014, 3, 1), 2, 0, 50, 50)
    ]


def test_recent_sales_and_refunds_dated_before_sale_do_not_bias_refund_rates(
    spark, tmp_path
):
    sales = dict(enumerate(at("2015-01-01") + timedelta(day) for day in range(120)))
    refunds = [
        (item_id, sold_at + timedelta(20), item_id)
        for item_id, sold_at in sales.items()
        if item_id < 100
    ]
    refunds += [(-1, at("2014-01-01"), 0)]
    shop = write_shop_tables(
        tmp_path, order_items=sales.items(), order_item_refunds=refunds
    )
    refund_rates = [
        row[2:]
        for row in collect_sorted_rows(refund_maturity(spark, shop, (7, 20, 30)))
    ]
    assert refund_rates == [(0, 100, 100)] * 3 + [(0, 100, None)]


def test_visit_ends_only_when_gap_exceeds_inactivity_timeout(spark, tmp_path):
    timestamps = [
        MONDAY + timedelta(seconds=offset) for offset in (-1, 1_799, 3_599.000001)
    ]
    pageviews = [
        (pageview_id, ts, 7) for pageview_id, ts in enumerate([*timestamps, None])
    ]
    shop = write_shop_tables(tmp_path, website_pageviews=pageviews * 2)
    assert collect_sorted_rows(visits_by_inactivity(spark, shop)) == [
        (7, 1, timestamps[0], timestamps[1], 2),
        (7, 2, timestamps[2], timestamps[2], 1),
    ]
