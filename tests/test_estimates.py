"""Tests that sketch estimates match exact counts within their error bounds."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product

import pytest

from footfall.plain_sql import plain_sql
from footfall.reports import estimates
from footfall.sources.schemas import PAGEVIEWS, SESSIONS
from footfall.star.facts import fact_website_sessions
from footfall.star.model import Star
from tests.support import query_duckdb

SESSION_FACT_SQL = f"({plain_sql(fact_website_sessions)})"


@pytest.fixture(params=["generated_shop", "awkward_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_users_by_month_and_source(spark, shop):
    users_by_group = defaultdict(set)
    sessions_sql = (
        f"SELECT session_date, traffic_source_type, user_id FROM {SESSION_FACT_SQL}"
    )
    for day, source, user_id in query_duckdb(shop, sessions_sql):
        if day is not None and user_id is not None:
            for group in product([day.replace(day=1), None], [source, None]):
                users_by_group[group].add(user_id)
    actual = {
        row[:2]: row.users_estimate
        for row in estimates.approx_users(spark, shop).collect()
    }
    exact = {group: len(users) for group, users in users_by_group.items()}
    assert actual == pytest.approx(exact, rel=0.05, abs=2)


def test_stored_sketches_support_arbitrary_date_ranges(spark, generated_shop, tmp_path):
    estimates.approx_users(spark, generated_shop, str(tmp_path))
    users_df = estimates.users_from_sketches(
        spark, str(tmp_path), date(2013, 2, 11), date(2014, 7, 3)
    )
    total = users_df.filter(
        "month_start IS NULL AND traffic_source_type IS NULL"
    ).first()
    date_filter = "created_at::DATE BETWEEN '2013-02-11' AND '2014-07-03'"
    distinct_users_sql = (
        f"SELECT count(DISTINCT user_id) FROM website_sessions WHERE {date_filter}"
    )
    [(exact,)] = query_duckdb(generated_shop, distinct_users_sql)
    assert total.users_estimate == pytest.approx(exact, rel=0.05)


def test_audience_overlap(spark, shop):
    audiences = defaultdict(set)
    for source, user_id in query_duckdb(
        shop, f"SELECT traffic_source_type, user_id FROM {SESSION_FACT_SQL}"
    ):
        if user_id is not None:
            audiences[source].add(user_id)
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_audience_overlap(spark, shop).collect()
    }
    assert sorted(actual) == list(combinations(sorted(audiences), 2))
    for (a, b), counts in actual.items():
        exact = len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])
        assert counts == pytest.approx(exact, abs=max(2, 0.03 * exact[0]))


def test_audience_overlap_when_cardinality_exceeds_sketch_size(spark):
    sessions_df = spark.range(2_000_000).selectExpr(
        "id AS website_session_id",
        "if(id < 1000000, id, id - 250000) AS user_id",
        "if(id < 1000000, 'socialbook', NULL) AS utm_source",
    )
    star = Star.from_raw(spark, {SESSIONS: sessions_df.to(SESSIONS.schema)})
    (pair,) = estimates.approx_audience_overlap(spark, star).collect()
    assert pair[2:] == pytest.approx((1_750_000, 250_000), abs=0.03 * 1_750_000)


def test_session_time_quantiles(spark, shop):
    durations = defaultdict(list)
    for source, seconds in query_duckdb(
        shop,
        f"""SELECT traffic_source_type,
            (epoch_us(max(v.created_at)) - epoch_us(min(v.created_at))) / 1e6
        FROM website_pageviews v JOIN {SESSION_FACT_SQL} USING (website_session_id)
        WHERE v.created_at IS NOT NULL
        GROUP BY website_session_id, 1 HAVING count(DISTINCT website_pageview_id) > 1 ORDER BY 2""",
    ):
        durations[source].append(seconds)
    actual = estimates.approx_session_time_quantiles(spark, shop).collect()
    assert sorted(row[:2] for row in actual) == list(
        product(sorted(durations), [25, 50, 75, 90, 99])
    )
    for source, percentile, n, estimate in actual:
        ranked = enumerate(durations[source], 1)
        within_rank_error = (
            duration
            for rank, duration in ranked
            if abs(rank - n * percentile / 100) <= 0.005 * n + 1
        )
        assert n == len(durations[source])
        assert pytest.approx(estimate, rel=1e-15) in within_rank_error


def test_frequent_urls(spark, shop):
    exact = Counter(
        url
        for (url,) in query_duckdb(shop, "SELECT pageview_url FROM website_pageviews")
    )
    del exact[None]
    n = exact.total()
    actual = estimates.approx_frequent_urls(spark, shop).collect()
    assert {url for url, count in exact.items() if count >= 0.002 * n} <= {
        row[0] for row in actual
    }
    for url, estimate, total in actual:
        assert total == n
        assert exact[url] >= 0.001 * n >= abs(estimate - exact[url])


def test_detects_frequent_urls_when_long_tail_exceeds_sketch_size(spark):
    url_expr = "if(id % 500 = 0, '/often', if(id % 1001 = 1, '/seldom', string(id)))"
    pageviews_df = (
        spark.range(1_000_000)
        .selectExpr(f"{url_expr} AS pageview_url")
        .to(PAGEVIEWS.schema)
    )
    actual_df = estimates.approx_frequent_urls(
        spark, Star.from_raw(spark, {PAGEVIEWS: pageviews_df})
    )
    assert actual_df.collect() == [
        ("/often", pytest.approx(2_000, abs=1_000), 1_000_000)
    ]
