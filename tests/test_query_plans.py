"""Check report query plans for pruning, predicate pushdown and unnecessary shuffles."""

import re
from datetime import date

import pytest

from footfall.plans.build import build_star
from footfall.plans.report_model import refresh_report_model
from footfall.plans.restatement import REVISED_RULES
from footfall.reports.conversion import cvr_by_entry_page, cvr_month_device
from footfall.reports.funnel import funnel_by_source
from footfall.reports.slicing import kpi_slicer_totals, report_filter
from footfall.sources.csv_lines import csv_scan_lf_quoted
from footfall.star import facts
from footfall.star.model import open_star
from footfall.star.semantic import Slicers, query_measures
from tests.support import assert_same_rows, get_query_plan


def get_scan_columns(df):
    """Return the column names read by each scan."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


def get_shuffle_keys(df):
    """Return the hash partitioning columns of each shuffle."""
    keys = re.findall(
        r"Arguments: hashpartitioning\((.*?)\), [A-Z]", get_query_plan(df)
    )
    return [re.findall(r"(\w+)#", key) for key in keys]


def get_pushed_filters(df):
    return " ".join(re.findall(r"PushedFilters: .*", get_query_plan(df)))


def test_report_scans_only_required_tables_and_columns(spark, generated_shop):
    assert get_scan_columns(cvr_month_device(spark, generated_shop)) == [
        ["order_id", "website_session_id"],
        ["website_session_id", "created_at", "device_type"],
    ]


@pytest.mark.parametrize(
    "job", [csv_scan_lf_quoted, facts.fact_website_sessions, facts.fact_order_items]
)
def test_row_level_jobs_do_not_shuffle(spark, generated_shop, job):
    assert "Exchange" not in get_query_plan(job(spark, generated_shop))


def test_csv_line_is_split_once(spark, generated_shop):
    assert (
        get_query_plan(csv_scan_lf_quoted(spark, generated_shop)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_pageviews_are_numbered_in_one_shuffle(spark, generated_shop):
    assert get_shuffle_keys(facts.fact_pageviews(spark, generated_shop)) == [
        ["website_session_id"]
    ]


def test_funnel_does_not_shuffle_by_pageview_id(spark, generated_shop):
    keys = get_shuffle_keys(funnel_by_source(spark, generated_shop))
    assert keys and not any("website_pageview_id" in key for key in keys)


def test_users_are_not_grouped_per_slicer_combination(spark, generated_shop):
    groupings = re.findall(
        r"Keys \[.*", get_query_plan(kpi_slicer_totals(spark, generated_shop))
    )
    assert groupings and not any(
        "user_id" in keys and "all_years" in keys for keys in groupings
    )


def test_users_are_not_shuffled_per_slicer_combination(spark, generated_shop):
    keys = get_shuffle_keys(kpi_slicer_totals(spark, generated_shop))
    assert keys and not any("user_id" in key and "all_years" in key for key in keys)


def test_revised_engagement_rules_use_one_aggregate_per_pageview(spark, generated_shop):
    star = open_star(spark, generated_shop, REVISED_RULES)
    plan = get_query_plan(
        query_measures(star, ["engaged_sessions", "product_sessions"])
    )
    aggregate_counts = re.findall(
        r"Keys .*website_pageview_id.*\nFunctions \[(\d+)\]", plan
    )
    assert set(aggregate_counts) == {"1"}


def test_slicers_are_pushed_down_to_session_and_pageview_scans(spark, generated_shop):
    filters = get_pushed_filters(report_filter(spark, generated_shop))
    assert "GreaterThanOrEqual(created_at,2014-01-01" in filters
    assert "EqualTo(is_repeat_session,0)" in filters
    assert "GreaterThanOrEqual(website_session_id," in filters


def test_date_slicer_prunes_day_partitions(spark, awkward_shop, tmp_path):
    build_star(spark, awkward_shop, str(tmp_path), partition_by_day=True)
    slicers = Slicers(start=date(2015, 1, 1), device_type=["mobile"])
    actual_df, expected_df = (
        query_measures(
            open_star(spark, location), ["sessions", "pageviews"], slicers=slicers
        )
        for location in (str(tmp_path), awkward_shop)
    )
    assert re.search(
        r"PartitionFilters: .*session_date#\d+ >= 2015-01-01", get_query_plan(actual_df)
    )
    assert "EqualTo(device_type,mobile)" in get_pushed_filters(actual_df)
    assert actual_df.collect() == expected_df.collect()


def test_report_model_avoids_joins_where_possible(spark, awkward_shop, tmp_path):
    model_path = str(tmp_path)
    refresh_report_model(spark, awkward_shop, model_path)
    assert "Join" not in get_query_plan(cvr_by_entry_page(spark, model_path))
    for report in (cvr_by_entry_page, report_filter):
        assert_same_rows(
            report(spark, model_path).collect(), report(spark, awkward_shop).collect()
        )
    with pytest.raises(ValueError, match="location of its own"):
        refresh_report_model(spark, model_path, f"{awkward_shop}/")
