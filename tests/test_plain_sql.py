"""Every job with an exact result matches its reference SQL and uses no cross join or UDF."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.jobs import JOBS
from footfall.plain_sql import plain_sql
from tests.support import assert_matches_sql, get_query_plan

EXACT_JOBS = [name for name, job in JOBS.items() if plain_sql(job)]
SESSION_FIXTURE_BY_SHOP = {
    "generated_shop": "spark",
    "awkward_shop": "strained",
    "empty_shop": "spark",
}


def compare(spark, name, shop):
    result_df = JOBS[name](spark, shop)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
    assert_matches_sql(result_df, plain_sql(JOBS[name]), shop)


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a single one would leave most cores idle."""
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["shop"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(6)
    yield {
        (name, shop): pool.submit(
            compare, get_fixture(SESSION_FIXTURE_BY_SHOP[shop]), name, get_fixture(shop)
        )
        for name, shop in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("shop", SESSION_FIXTURE_BY_SHOP)
def test_job_matches_reference_sql(comparisons, shop, name):
    comparisons[name, shop].result()
