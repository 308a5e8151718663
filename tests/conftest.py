"""Shared Spark session and shop dataset fixtures."""

from contextlib import contextmanager
from itertools import count

import pytest

from footfall.operators.skew import MIN_SLICE_ROWS_SETTING
from footfall.scratch import SHARED_FOLDER_SETTING
from footfall.session import build_session
from footfall.sources.layer import Layer
from tests.awkward_shop import generate_edge_case_tables
from tests.support import get_shared_data_path, write_shop_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return a session in a daylight-saving time zone. Results must not depend on the zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Test queries are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that salts hot keys even in tiny tables and disables auto-broadcasting."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def generated_shop():
    return get_shared_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_at_publish(monkeypatch):
    """Return a context manager that injects a failure before or after a job's nth publish."""

    @contextmanager
    def inject_failure(nth=1, after=False):
        original_publish = Layer.publish
        call_counter = count(1)

        def failing_publish(layer, **notes):
            should_fail = next(call_counter) == nth
            if after or not should_fail:
                original_publish(layer, **notes)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Layer, "publish", failing_publish)
            yield

    return inject_failure
