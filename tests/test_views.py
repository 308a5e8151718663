"""Tests that SQL views expose only the latest published release."""

from footfall.sources.layer import Layer, run_sql
from tests.support import collect_sorted_rows

STATEMENT = "SELECT id FROM numbers"


def create_published_layer(spark, location, row_id):
    layer = Layer(spark, location)
    layer.replace("numbers", spark.range(row_id, row_id + 1))
    layer.publish()
    return layer


def test_views_track_latest_release_and_exclude_unpublished_rows(spark, tmp_path):
    session = spark.newSession()
    layer = create_published_layer(session, tmp_path, 1)
    layer.upsert("numbers", session.range(2, 3), ["id"])
    layer.register_views()
    assert collect_sorted_rows(session.sql(STATEMENT)) == [(1,)]
    layer.publish()
    assert collect_sorted_rows(session.sql(STATEMENT)) == [(1,), (2,)]
    create_published_layer(session, tmp_path, 3)
    assert collect_sorted_rows(session.sql(STATEMENT)) == [(3,)]
    assert collect_sorted_rows(
        run_sql(spark.newSession(), str(tmp_path), STATEMENT)
    ) == [(3,)]


def test_view_resolves_to_last_registered_location(spark, tmp_path):
    session = spark.newSession()
    create_published_layer(session, tmp_path / "first", 1).register_views()
    create_published_layer(session, tmp_path / "second", 2).register_views()
    create_published_layer(session, tmp_path / "first", 3)
    assert collect_sorted_rows(session.sql(STATEMENT)) == [(2,)]
