"""Fixtures for the generated corpus and a Spark session tuned for small test corpora."""

import pytest

from footfall.operators.skew import MIN_SLICE_ROWS_SETTING
from tests.support import get_shared_data_path


@pytest.fixture(scope="session")
def generated_corpus():
    return get_shared_data_path("sf0.01")


@pytest.fixture(scope="session")
def small(spark):
    """Return a low-parallelism session that salts keys with as few as a few dozen rows."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "8")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    return session
