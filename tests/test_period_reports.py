"""Test date-range KPI cards and funnel trends on datasets small enough to verify by hand."""

from datetime import date

import pytest

from footfall.operators.periods import Period
from footfall.reports.funnel import funnel_trend_by_dimension
from footfall.reports.slicing import kpi_cards_date_range
from footfall.star.semantic import Slicers
from tests.support import at, collect_sorted_rows, write_shop_tables


@pytest.mark.parametrize(
    ("day", "months", "moved"),
    [
        ("2014-04-30", 1, "2014-03-31"),
        ("2014-03-30", 1, "2014-02-28"),
        ("2013-02-28", 12, "2012-02-29"),
        ("2012-02-28", 1, "2012-01-28"),
        ("2014-01-15", 1, "2013-12-15"),
    ],
)
def test_period_shift_preserves_month_ends(day, months, moved):
    day = date.fromisoformat(day)
    moved = date.fromisoformat(moved)
    assert Period(day, day).moved_back(months) == (moved, moved)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    days = [
        "2013-04-10",
        "2014-03-09",
        "2014-03-10",
        "2014-03-31 23:59:59",
        *["2014-04-30"] * 3,
    ]
    sessions = [
        (n, at(day), 7, 0, None, None, None, "Mobile") for n, day in enumerate(days)
    ]
    sessions += [sessions[-1], (9, at("2014-04-20"), 8, 0)]
    views = [(n, None, n, "/products") for n in (2, 4, 5, 6)]
    folder = tmp_path_factory.mktemp("periods")
    return write_shop_tables(folder, website_sessions=sessions, website_pageviews=views)


def test_kpi_cards_use_comparison_periods_outside_date_range(spark, shop):
    slicers = Slicers(date(2014, 4, 10), date(2014, 5, 31), device_type=["mobile"])
    cards = {
        (row.scope, row.period_start.month, row.measure): row[4:]
        for row in kpi_cards_date_range(spark, shop, slicers).collect()
    }
    assert len(cards) == 30
    assert cards["month", 4, "total_sessions"] == (3, 2, 1, 50, 200)
    assert cards["month", 5, "total_sessions"] == (0, 3, None, -100, None)
    assert cards["month", 5, "bounce_rate_pct"] == (None, 100, None, None, None)
    assert cards["total", 4, "total_sessions"] == (3, 5, 1, -40, 200)
    assert cards["total", 4, "total_users"] == (1, 1, 1, 0, 0)


def test_kpi_cards_require_start_and_end_dates(spark, shop):
    with pytest.raises(ValueError, match="last day"):
        kpi_cards_date_range(spark, shop, Slicers(start=date(2014, 4, 1)))


def test_funnel_trend_compares_outside_date_slicer_and_keeps_null_members(spark, shop):
    trend_df = funnel_trend_by_dimension(
        spark, shop, ["device_type"], Slicers(date(2014, 4, 1))
    )
    product_stage_df = trend_df.filter("stage = 'Product Page'").selectExpr(
        "member",
        "sessions",
        "drop_off_pct",
        "mom_pct",
        "py_pct",
        "prior_year_drop_off_pct",
    )
    assert collect_sorted_rows(product_stage_df) == [
        ("mobile", 3, 0, 200, None, 100),
        (None, 0, 100, None, None, None),
    ]
