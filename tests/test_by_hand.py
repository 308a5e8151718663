"""Tests for reports and data quality checks against hand-computed results on small datasets."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from footfall.jobs import JOBS
from footfall.sources.layer import Layer
from footfall.star.model import DIM_DATE, FACT_ORDERS, FACT_PAGEVIEWS
from tests.support import assert_same_rows, at, collect_sorted_rows, write_shop_tables

MARCH = date(2014, 3, 1)
TEN = Decimal(10)
FOUR = Decimal(4)


def after(seconds=0, days=0):
    return at("2014-03-10 12:00") + timedelta(days, seconds)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables with every row duplicated."""

    def run_job(job, **tables):
        shop = write_shop_tables(
            tmp_path, **{name: [*rows, *rows] for name, rows in tables.items()}
        )
        return collect_sorted_rows(JOBS[job](spark, shop))

    return run_job


def test_order_totals(run):
    orders = [(key, None, 1, 1, 7, 1, TEN, FOUR) for key in (1, 2, 3, 4)]
    items = [(1, None, 1, 7, 1, TEN, FOUR), (2, None, 3, 8, 1, TEN, FOUR)]
    items += [(3, None, 4, 7, 1, TEN, FOUR), (4, None, 4, 7, 0, FOUR, None)]
    assert run("dq_order_totals", shop_orders=orders, order_items=items) == [
        (2, "no_items", 0),
        (3, "primary_product", 1),
        (4, "item_count", 2),
        (4, "price", 2),
    ]


def test_refunds(run):
    items = [(key, after(), 50, 7, 1, TEN) for key in (1, 2)]
    refunds = [
        (1, after(), 1, 50, TEN),
        (2, after(-1), 2, 50, TEN),
        (3, after(1), 2, 51, FOUR),
    ]
    assert run(
        "dq_refunds", order_items=items, order_item_refunds=[*refunds, (4, None, 9)]
    ) == [
        (2, "before_sale", 2, TEN),
        (2, "over_refund", 2, TEN),
        (3, "over_refund", 2, FOUR),
        (3, "wrong_order", 2, FOUR),
        (4, "unknown_item", 9, None),
    ]


def test_late_pageviews(run):
    pageviews = [*enumerate(map(after, (0, -60, -61, 500, -3_101, -90_000))), (9, None)]
    assert run("dq_late_pageviews", website_pageviews=pageviews) == [
        (MARCH, 6, 3, 2, 1, 90_500)
    ]


def test_lander_ab_test_against_homepage(run):
    actual = run(
        "lander_ab_test",
        website_sessions=[(key, after()) for key in range(8)],
        website_pageviews=[
            (key, after(), key, "/home" if key < 4 else "/lander-2") for key in range(8)
        ],
        shop_orders=[
            (key, None, session_id) for key, session_id in enumerate((0, 4, 5, 6, 6))
        ],
    )
    assert_same_rows(actual, [(MARCH, "/lander-2", 4, 3, 4, 1, math.sqrt(2), False)])


def test_cohort_retention(run):
    visits = [(0, 5), (1, 5), (0, 6), (52, 5), (53, 5), (22, 7), (0, None)]
    sessions = [
        (key, after(days=days), user_id) for key, (days, user_id) in enumerate(visits)
    ]
    assert run("user_cohort_retention", website_sessions=sessions) == [
        (MARCH, 0, 2, 2, 3, 100),
        (MARCH, 2, 2, 1, 2, 50),
        (date(2014, 4, 1), 0, 1, 1, 1, 100),
    ]


def test_slicer_totals_count_distinct_users_and_distinguish_nulls_from_totals(run):
    sessions = [(1, after(), 5, 0, None, None, None, "Mobile"), (2, after(), 5)]
    actual = run(
        "kpi_slicer_totals", website_sessions=sessions, shop_orders=[(1, None, 1)]
    )
    assert len(actual) == 12
    assert actual[-3:] == [
        (True, True, False, None, None, "mobile", 1, 1, 1, 100),
        (True, True, False, None, None, None, 1, 1, 0, 0),
        (True, True, True, None, None, None, 2, 1, 1, 50),
    ]


def test_cross_sell(run):
    orders = [(key, None, 1, 1, 7) for key in range(4)]
    items = [
        (1, None, 0, 7, 1, TEN),
        (2, None, 0, 8, 0, FOUR),
        (3, None, 0, 8, 0, TEN),
        (4, None, 1, 7, 0),
    ]
    assert run("product_cross_sell", shop_orders=orders, order_items=items) == [
        (7, 7, 4, 1, 1, 0, 25),
        (7, 8, 4, 1, 2, 14, 25),
    ]


def test_dwell_and_exits(run):
    pageviews = [
        (1, after(0), 1, "/a"),
        (2, after(10), 1, "/b"),
        (3, after(15), 1, "/a"),
    ]
    pageviews += [(6, after(0), 2, "/a"), (5, after(30), 2, "/b"), (4, None, 2, "/a")]
    assert run("page_dwell_and_exits", website_pageviews=pageviews) == [
        ("/a", 4, 2, 2, 2, 50, 20),
        ("/b", 2, 2, 0, 0, 0, 5),
    ]


def test_order_tracking(run):
    actual = run(
        "val_order_tracking",
        website_sessions=[(key, after()) for key in range(6)],
        website_pageviews=[(key, after(), key, "/thank-you") for key in range(1, 6)],
        shop_orders=[(key, None, key) for key in range(4)],
    )
    assert actual == [(MARCH, 4, 5, 1, 2, 25)]


def test_validation_detects_missing_rows_in_stored_star_schema(spark, tmp_path):
    shop = write_shop_tables(
        tmp_path / "shop",
        website_sessions=[(1, after()), (2, after(days=1))],
        website_pageviews=[(1, after(), 1), (2, after(), 2)],
        shop_orders=[(1, None, 1), (2, None, 2)],
    )
    star_path = str(tmp_path / "star")
    date_range = (date(2012, 1, 1), date(2016, 12, 31))
    JOBS["build_star"](spark, shop, star_path)
    assert collect_sorted_rows(JOBS["validate_star"](spark, star_path)) == [
        (*date_range, 1827, 2, 0, 2, 2, 100)
    ]

    layer = Layer(spark, star_path)
    deletions = {
        DIM_DATE: "date_key = 20140310",
        FACT_PAGEVIEWS: "true",
        FACT_ORDERS: "order_id = 1",
    }
    layer.replace_all(
        {
            name: layer.read(name).filter(f"NOT {predicate}")
            for name, predicate in deletions.items()
        }
    )
    layer.publish()
    assert collect_sorted_rows(JOBS["validate_star"](spark, star_path)) == [
        (*date_range, 1826, 2, 1, 0, 1, 50)
    ]
