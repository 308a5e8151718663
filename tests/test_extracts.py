"""Tests for deduplicated and sampled extracts of the raw tables."""

import math

import pytest

from footfall.errors import CheckFailed
from footfall.plain_sql import plain_sql
from footfall.plans.extracts import dedupe_raw_tables, sample_sessions
from footfall.sources.layer import Layer
from footfall.sources.schemas import ORDERS, PAGEVIEWS, RAW_TABLES, SESSIONS
from footfall.sources.tables import RawTables
from footfall.star.rollup import session_rollup
from tests.support import (
    assert_matches_sql,
    query_duckdb,
    collect_sorted_rows,
    write_shop_tables,
)


def test_dedupe_removes_duplicate_rows(spark, awkward_shop, tmp_path):
    dedupe_raw_tables(spark, awkward_shop, str(tmp_path))
    deduped = RawTables(spark, str(tmp_path))
    for table in RAW_TABLES:
        assert_matches_sql(
            deduped[table], f"SELECT DISTINCT * FROM {table.name}", awkward_shop
        )
    rerun_report_df = dedupe_raw_tables(spark, str(tmp_path), str(tmp_path))
    assert {
        (row.rows_removed, row.max_copies) for row in rerun_report_df.collect()
    } == {(0, 1)}


def test_dedupe_fails_on_conflicting_rows_with_same_key(spark, tmp_path):
    shop = write_shop_tables(
        tmp_path / "shop", products=[(1, None, "Kite"), (1, None, "Drum")]
    )
    with pytest.raises(CheckFailed, match="products"):
        dedupe_raw_tables(spark, shop, str(tmp_path / "clean"))
    assert Layer(spark, tmp_path / "clean").tables == []


def test_samples_about_ten_percent_of_sessions_per_year(spark, generated_shop):
    sample_df = sample_sessions(spark, generated_shop).selectExpr(
        "year(created_at) AS year"
    )
    sample_counts = dict(sample_df.groupBy("year").count().collect())
    yearly_counts_sql = """SELECT year(created_at), count(DISTINCT website_session_id)
        FROM website_sessions GROUP BY 1"""
    for year, n_sessions in query_duckdb(generated_shop, yearly_counts_sql):
        assert (
            abs(sample_counts.get(year, 0) - 0.1 * n_sessions)
            <= 1.5 * math.sqrt(n_sessions) + 1
        )


@pytest.mark.parametrize("fraction", [0.5, 1.0])
def test_sample_contains_only_complete_sessions(
    strained, awkward_shop, tmp_path, fraction
):
    sample_df = sample_sessions(strained, awkward_shop, str(tmp_path), fraction).drop(
        "created_at"
    )
    session_filter = f"website_session_id IN {[row[0] for row in sample_df.collect()]}"
    counts_sql = f"SELECT website_session_id, pageviews, orders FROM ({plain_sql(session_rollup)})"
    assert_matches_sql(sample_df, f"{counts_sql} WHERE {session_filter}", awkward_shop)
    for table in (SESSIONS, PAGEVIEWS, ORDERS):
        expected_sql = f"SELECT DISTINCT * FROM {table.name} WHERE {session_filter}"
        assert_matches_sql(
            RawTables(strained, str(tmp_path))[table], expected_sql, awkward_shop
        )


def test_sampling_is_stable_when_rows_are_added(spark, tmp_path):
    small_shop = write_shop_tables(
        tmp_path / "few", website_sessions=[(key,) for key in range(200)]
    )
    large_shop = write_shop_tables(
        tmp_path / "many", website_sessions=[(key,) for key in reversed(range(900))]
    )
    overlap_df = sample_sessions(spark, large_shop).filter("website_session_id < 200")
    assert (
        collect_sorted_rows(sample_sessions(spark, small_shop))
        == collect_sorted_rows(overlap_df)
        != []
    )
