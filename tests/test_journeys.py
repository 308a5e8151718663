"""Check session paths and Markov models against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from footfall.models.journeys import page_conversion_chance, source_removal_effect
from footfall.operators import absorption
from footfall.operators.frames import create_local_df
from footfall.plain_sql import plain_sql
from footfall.reports.attribution import order_touch_attribution
from footfall.reports.paths import top_session_paths
from footfall.star.facts import fact_website_sessions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    query_duckdb,
    collect_sorted_rows,
    write_shop_tables,
)

WON, LOST, START = ("won",), ("lost",), ("start",)


@pytest.fixture(
    params=[
        ("spark", "generated_shop"),
        ("strained", "awkward_shop"),
        ("spark", "empty_shop"),
    ]
)
def session_and_shop(request):
    return [request.getfixturevalue(name) for name in request.param]


def count_transitions(journeys):
    return Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )


def solve_absorption_probabilities(transitions, removed_state=None):
    """Solve a dense system for each state's conversion probability, treating entry to ``removed_state`` as LOST."""
    index = {state: n for n, state in enumerate({state for state, _ in transitions})}
    coefficients = np.zeros((len(index), len(index)))
    conversions = np.zeros(len(index))
    for (state, target), count in transitions.items():
        coefficients[index[state], index[state]] += count
        conversions[index[state]] += count * (target == WON)
        if target in index and target != removed_state:
            coefficients[index[state], index[target]] -= count
    return dict(zip(index, np.linalg.solve(coefficients, conversions).tolist()))


def get_converted_session_ids(shop):
    return {
        session_id
        for (session_id,) in query_duckdb(
            shop, "SELECT website_session_id FROM shop_orders"
        )
    }


def test_page_conversion_probabilities_match_reference(session_and_shop):
    spark, shop = session_and_shop
    journeys = defaultdict(list)
    converted_ids = get_converted_session_ids(shop)
    ordered_pageviews_sql = (
        "SELECT DISTINCT * FROM website_pageviews ORDER BY 2 NULLS LAST, 1"
    )
    for _, _, session_id, url in query_duckdb(shop, ordered_pageviews_sql):
        if session_id is not None and url is not None:
            journeys[session_id].append(url)
    transitions = count_transitions(
        [*urls, WON if key in converted_ids else LOST] for key, urls in journeys.items()
    )
    view_counts = Counter(url for urls in journeys.values() for url in urls)
    expected = [
        (url, view_counts[url], prob)
        for url, prob in solve_absorption_probabilities(transitions).items()
    ]
    assert_same_rows(page_conversion_chance(spark, shop).collect(), expected)


def solve_in_spark(spark, transitions):
    edge_counts = defaultdict(lambda: np.zeros(2, int))
    for (state, target), count in transitions.items():
        edge_counts[
            state, None if target in (WON, LOST) else target
        ] += count, count * (target == WON)
    rows = [(*edge, *counts) for edge, counts in edge_counts.items()]
    transitions_df = create_local_df(
        spark, rows, "state string, target string, weight long, won long"
    )
    return dict(absorption.absorption_probabilities(transitions_df).collect())


def generate_random_journeys(num_pages, num_journeys):
    rng = random.Random(1)
    return [
        [f"page {rng.randrange(num_pages)}" for _ in range(rng.randrange(1, 3))]
        + [rng.choice([WON, LOST])]
        for _ in range(num_journeys)
    ]


def test_long_chains_and_nearly_closed_cycles_are_solved_exactly(spark):
    chain = [*(f"crawled {n}" for n in range(200)), "page 0", LOST]
    cycle = [*[f"probe {n}" for n in range(20)] * 5_000, WON]
    transitions = count_transitions(
        [
            *generate_random_journeys(30, 100),
            chain,
            cycle,
            ["dead", "end", "dead", LOST],
        ]
    )
    actual = solve_in_spark(spark, transitions)
    assert actual == pytest.approx(
        solve_absorption_probabilities(transitions), abs=1e-9
    )
    assert actual["dead"] == actual["end"] == 0


def test_solver_handles_large_chain_with_rare_absorption(spark):
    rng = random.Random(3)
    crawler_journey = [*(f"page {rng.randrange(4_000)}" for _ in range(120_000)), LOST]
    transitions = count_transitions(
        [crawler_journey, *([f"page {n}", WON if n % 4 else LOST] for n in range(200))]
    )
    assert solve_in_spark(spark, transitions) == pytest.approx(
        solve_absorption_probabilities(transitions), abs=1e-11
    )


def test_solver_converges_with_limited_search_directions(spark, monkeypatch):
    monkeypatch.setattr(absorption, "MAX_DIRECTIONS", 6)
    transitions = count_transitions(
        [
            *generate_random_journeys(12, 400),
            ["dead", "end", "dead", LOST],
            *[["end", LOST]] * 3,
        ]
    )
    actual = solve_in_spark(spark, transitions)
    assert actual == pytest.approx(
        solve_absorption_probabilities(transitions), abs=1e-11
    )
    assert actual["dead"] == 0


def test_removal_effects_match_reference(session_and_shop):
    spark, shop = session_and_shop
    journeys = []
    open_journeys = defaultdict(lambda: [START])
    converted_ids = get_converted_session_ids(shop)
    for _, session_id, user_id, source in query_duckdb(
        shop,
        f"""SELECT DISTINCT created_at, website_session_id, user_id, traffic_source_type
        FROM ({plain_sql(fact_website_sessions)})
        WHERE user_id IS NOT NULL AND created_at IS NOT NULL ORDER BY 1, 2""",
    ):
        open_journeys[user_id].append(source)
        if session_id in converted_ids:
            journeys.append([*open_journeys.pop(user_id), WON])
    transitions = count_transitions(
        [*journeys, *([*journey, LOST] for journey in open_journeys.values())]
    )
    probs = solve_absorption_probabilities(transitions)
    effects = {
        s: 1 - solve_absorption_probabilities(transitions, s)[START] / probs[START]
        for s in probs
        if s != START
    }
    total_effect = sum(effects.values())
    expected = [
        (s, effect, len(journeys) * effect / total_effect)
        for s, effect in effects.items()
    ]
    assert_same_rows(source_removal_effect(spark, shop).collect(), expected)


def test_removal_effect_is_null_without_orders(spark, tmp_path):
    shop = write_shop_tables(tmp_path, website_sessions=[(1, at("2014-01-01"), 5)])
    assert collect_sorted_rows(source_removal_effect(spark, shop)) == [
        ("direct", None, None)
    ]


def test_lookback_window_start_is_inclusive(spark, tmp_path):
    sessions = [
        (1, at("2014-02-20 11:59:59.999999"), 5, 0, "bsearch", "ad"),
        (2, at("2014-02-20 12:00"), 5, 0, "socialbook"),
        (3, at("2014-03-22 12:00"), 5),
        (4, at("2014-03-22 12:00"), 5, 0, "gsearch", "ad"),
    ]
    shop = write_shop_tables(
        tmp_path, website_sessions=sessions, shop_orders=[(1, None, 3), (2, None, 3)]
    )
    credits = collect_sorted_rows(order_touch_attribution(spark, shop))
    assert credits == [("direct", 0, 2, 1.0), ("paid_social", 2, 0, 1.0)]


def test_paths_with_long_common_prefix_stay_distinct_and_rank_lexicographically(
    strained, tmp_path
):
    rng = random.Random(5)
    pages = ["/home", "/cart", "/billing", "/help"]
    prefix = ["/lander-1", "/products"] * 12
    paths = [
        [*prefix, *rng.sample(pages, 4), "/shipping", *rng.sample(pages, 2)]
        for _ in range(150)
    ]
    paths += [pages * 900, pages * 900]
    views = [(session_id, url) for session_id, path in enumerate(paths) for url in path]
    undated_views = [(key, None, *view) for key, view in enumerate(views)]
    shop = write_shop_tables(tmp_path, website_pageviews=undated_views)
    assert_matches_sql(
        top_session_paths(strained, shop), plain_sql(top_session_paths), shop
    )
