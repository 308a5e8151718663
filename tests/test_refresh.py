"""Tests that multi-stage refreshes write all outputs and resume after an interruption."""

from decimal import Decimal
from inspect import signature

import pytest
from footfall.jobs import JOBS
from footfall.plain_sql import plain_sql
from footfall.plans.build import build_star
from footfall.plans.report_model import DASHBOARD_PAGES, refresh_report_model
from footfall.plans.warehouse import refresh_warehouse
from footfall.rules import Rules, SourceRule
from footfall.session import run_concurrently
from footfall.sources.layer import Layer
from footfall.star.model import SESSION_TABLE, open_star
from footfall.star.semantic import query_measures
from tests.support import assert_matches_sql, at, collect_sorted_rows, write_shop_tables

STAGES = ["raw", "raw_checks", "star", "star_checks", "report"]


def test_warehouse_refresh_resumes_from_first_incomplete_stage(
    spark, awkward_shop, tmp_path, stop_at_publish
):
    def get_releases():
        return [Layer(spark, tmp_path / stage).release for stage in STAGES]

    with stop_at_publish(3):
        refresh_warehouse(spark, awkward_shop, str(tmp_path))
    assert get_releases() == [1, 1, 0, 0, 0]

    report_df = refresh_warehouse(spark, awkward_shop, str(tmp_path))
    assert get_releases() == [1, 1, 1, 1, 1]
    assert_matches_sql(report_df, plain_sql(refresh_warehouse), awkward_shop)
    assert (
        not Layer(spark, tmp_path / "raw_checks")
        .read("checks")
        .filter("NOT passed")
        .isEmpty()
    )
    assert (
        Layer(spark, tmp_path / "star_checks").read("checks").first().total_days == 1827
    )

    with stop_at_publish(2):
        refresh_warehouse(spark, awkward_shop, str(tmp_path))
    assert get_releases() == [2, 1, 1, 1, 1]


def test_all_reports_on_report_model_match_reference_sql(spark, awkward_shop, tmp_path):
    star_path = str(tmp_path / "star")
    model_path = str(tmp_path / "model")
    build_star(spark, awkward_shop, star_path)
    refresh_report_model(spark, star_path, model_path)

    def check_report(report):
        assert_matches_sql(report(spark, model_path), plain_sql(report), awkward_shop)

    reports = [job for job in JOBS.values() if "source" in signature(job).parameters]
    assert len(run_concurrently(spark, check_report, filter(plain_sql, reports))) > 50


def test_report_model_pins_star_release_and_rules(spark, tmp_path):
    star_path = str(tmp_path / "star")
    model_path = str(tmp_path / "model")
    noon = at("2015-01-01 12:00")
    rules = Rules(sources=(SourceRule("mail", "newsletter"),), engaged_from_seconds=5)

    def build_with_price(price):
        shop = write_shop_tables(
            tmp_path / str(price),
            website_sessions=[(1, noon, 5, 0, "newsletter")],
            shop_orders=[(1, noon, 1, 5, 9, 1, Decimal(price))],
            order_items=[(1, noon, 1, 9, 1, Decimal(price))],
            order_item_refunds=[(1, noon, 1, 1, Decimal(price - 10))],
        )
        build_star(spark, shop, star_path, rules)

    build_with_price(price=15)
    refresh_report_model(spark, star_path, model_path)
    build_with_price(price=35)
    snapshot = open_star(spark, model_path)
    measures = ["revenue_usd", "net_revenue_usd"]
    assert collect_sorted_rows(query_measures(snapshot, measures)) == [(15, 10)]
    assert collect_sorted_rows(
        query_measures(snapshot, measures, by=["product_id"])
    ) == [(9, 15, 10)]
    assert snapshot.rules == rules
    assert collect_sorted_rows(JOBS["order_touch_attribution"](spark, star_path)) == [
        ("mail", 1, 1, 1.0)
    ]


def test_sql_views_include_published_incremental_changes(spark, tmp_path):
    spark, star_path, jan_9, jan_10 = (
        spark.newSession(),
        str(tmp_path / "star"),
        at("2015-01-09"),
        at("2015-01-10"),
    )
    shop = write_shop_tables(
        tmp_path / "shop",
        website_sessions=[(7, jan_9), (8, jan_10)],
        website_pageviews=[(1, jan_10, 7, "/cart")],
        shop_orders=[(1, jan_10, 7)],
    )
    build_star(spark, shop, star_path)
    late_batch = write_shop_tables(
        tmp_path / "late", website_pageviews=[(2, jan_9, 7, "/home")]
    )
    JOBS["add_pageviews"](spark, late_batch, star_path)
    Layer(spark, star_path).register_views()
    expected = {
        "SELECT pageview_url, page_order FROM fact_pageviews": [
            ("/cart", 2),
            ("/home", 1),
        ],
        "SELECT count(*), year(max(full_date)) FROM dim_date": [(1827, 2016)],
        """SELECT traffic_source_type, count(order_id) / count(*) FROM fact_website_sessions
        LEFT JOIN fact_orders USING (website_session_id) GROUP BY ALL""": [
            ("direct", 0.5)
        ],
    }
    assert {
        query: collect_sorted_rows(spark.sql(query)) for query in expected
    } == expected


@pytest.mark.parametrize("job", ["dq_preview", "sample_sessions"])
def test_extract_cannot_overwrite_its_input(spark, tmp_path, job):
    shop = write_shop_tables(tmp_path)
    with pytest.raises(ValueError, match="location of its own"):
        JOBS[job](spark, shop, shop)
