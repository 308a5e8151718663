"""Tests that streams converge to the batch result regardless of micro-batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from footfall.operators.frames import create_local_df
from footfall.plain_sql import plain_sql
from footfall.sources.csv_files import append_uploads
from footfall.sources.layer import Layer
from footfall.sources.schemas import SESSIONS
from footfall.sources.tables import read_landing
from footfall.streaming import ingest, sales, traffic
from footfall.streaming.runner import Pace
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    append_parquet_files,
    assert_matches_sql,
    at,
    collect_sorted_rows,
    write_shop_tables,
)

STREAMS = [
    ingest.stream_load_raw,
    ingest.stream_fact_sessions,
    traffic.stream_hourly_traffic,
    traffic.stream_session_progress,
    traffic.stream_abandoned_carts,
    sales.stream_session_orders,
    sales.stream_daily_net_revenue,
]


@pytest.mark.parametrize("stream", STREAMS)
def test_exactly_once_with_restarts_and_late_data(
    spark, tmp_path, monkeypatch, stop_at_publish, stream
):
    monkeypatch.setattr("footfall.sources.layer.MAX_SMALL_FOLDERS", 2)
    tables = generate_edge_case_tables(seed=3)
    target = str(tmp_path / "target")

    def append_batch(batch_index):
        batch = {name: rows[batch_index::4] for name, rows in tables.items()}
        return append_parquet_files(tmp_path / "shop", **batch)

    stream(spark, append_batch(0), target)
    with stop_at_publish(after=False):
        stream(spark, append_batch(1), target)
    with stop_at_publish(2, after=True):
        stream(spark, append_batch(2), target)
    shop = append_batch(3)
    assert_matches_sql(
        stream(spark, shop, target, Pace(max_files=1)), plain_sql(stream), shop
    )
    assert Layer(spark, target).release == 4


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_without_input_files_returns_empty_table(
    spark, tmp_path, empty_shop, stream
):
    assert_matches_sql(stream(spark, str(tmp_path)), plain_sql(stream), empty_shop)


def test_order_removes_session_from_abandoned_carts(spark, tmp_path):
    target = str(tmp_path / "target")
    shop = write_shop_tables(
        tmp_path, website_pageviews=[(1, None, 7, "/cart"), (2, None, 8, "/cart")]
    )
    abandoned_carts = collect_sorted_rows(
        traffic.stream_abandoned_carts(spark, shop, target)
    )
    assert [row[0] for row in abandoned_carts] == [7, 8]
    append_parquet_files(tmp_path, shop_orders=[(1, None, 7)])
    assert collect_sorted_rows(traffic.stream_abandoned_carts(spark, shop, target)) == [
        (8, 1, None, False)
    ]


def test_order_stays_pending_until_session_arrives(spark, tmp_path):
    target = str(tmp_path / "target")
    noon = at("2015-01-01 12:00")
    shop = write_shop_tables(tmp_path, shop_orders=[(1, at("2015-01-01 12:01"), 7)])
    assert collect_sorted_rows(sales.stream_session_orders(spark, shop, target)) == [
        (1, 7, *[None] * 4)
    ]
    append_parquet_files(tmp_path, website_sessions=[(7, noon)])
    attributed_df = sales.stream_session_orders(spark, shop, target)
    assert collect_sorted_rows(attributed_df) == [
        (1, 7, None, noon.date(), "direct", 60.0)
    ]
    assert Layer(spark, target).read(sales.PENDING_ORDERS).isEmpty()


def test_out_of_order_pageview_updates_landing_page(spark, tmp_path):
    target = str(tmp_path / "target")
    nine_am = at("2015-01-01 09:00")
    ten_am = at("2015-01-01 10:00")
    shop = write_shop_tables(
        tmp_path, website_pageviews=[(1, ten_am, 7, "/cart"), (2, ten_am, 8, "/home")]
    )
    files_before = set(
        traffic.stream_session_progress(spark, shop, target).inputFiles()
    )
    append_parquet_files(
        tmp_path,
        website_pageviews=[(1, ten_am, 7, "/cart"), (3, nine_am, 7, "/lander-1")],
    )
    progress_df = traffic.stream_session_progress(spark, shop, target)
    assert collect_sorted_rows(progress_df)[0] == (
        7,
        2,
        nine_am,
        ten_am,
        "/lander-1",
        "cart",
    )
    assert (
        spark.read.parquet(*set(progress_df.inputFiles()) - files_before).count() == 1
    )


def test_csv_uploads_stream_through_raw_layer_to_live_table(spark, tmp_path):
    uploads, landing, raw, live = (
        tmp_path / name for name in ("csv", "landing", "raw", "live")
    )
    for upload_id, pageview_ids in enumerate([(1, 2), (2, 3, "NULL")], 1):
        lines = [
            "header",
            *(
                f"{pageview_id},2015-01-01 09:30:00,7,/home"
                for pageview_id in pageview_ids
            ),
        ]
        (uploads / str(upload_id)).mkdir(parents=True)
        (uploads / str(upload_id) / "website_pageviews.csv").write_text(
            "\n".join(lines)
        )
        append_uploads(spark, f"{uploads}/{upload_id}", str(landing))
        append_uploads(spark, str(uploads), str(landing))
        load_summary_df = ingest.stream_load_raw(spark, str(landing), str(raw))
        hourly_df = traffic.stream_hourly_traffic(spark, str(raw), str(live))
    assert [
        row[0] for row in collect_sorted_rows(read_landing(spark, str(landing)))
    ] == list(range(1, 8))
    assert load_summary_df.first().rows_loaded == 5
    assert collect_sorted_rows(hourly_df) == [(at("2015-01-01 09:00"), "home", 3, 1)]


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    shop = write_shop_tables(tmp_path / "shop")
    target = str(tmp_path / "target")
    append_parquet_files(tmp_path / "later", website_sessions=[(1,)])
    (new_file,) = (tmp_path / "later/website_sessions.parquet").iterdir()

    def await_release(release):
        deadline = time.monotonic() + 120
        while Layer(spark, target).release < release:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.stream_fact_sessions, spark, shop, target, Pace("1 second")
        )
        try:
            await_release(1)
            # Use a hard link so the running stream never sees a partially written file.
            (tmp_path / "shop/website_sessions.parquet" / new_file.name).hardlink_to(
                new_file
            )
            await_release(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 1


def test_stream_rejects_full_refresh_landing_table(spark, tmp_path):
    Layer(spark, tmp_path).publish()
    with pytest.raises(ValueError, match="twice"):
        ingest.stream_load_raw(spark, str(tmp_path))


def test_state_is_published_with_result_without_changing_spark_conf(spark, tmp_path):
    conf_before = spark.conf.getAll
    target = str(tmp_path / "target")
    sales.stream_daily_net_revenue(
        spark, write_shop_tables(tmp_path, shop_orders=[(1,), (1,)]), target
    )
    layer = Layer(spark, target)
    assert (layer.release, layer.tables) == (
        1,
        [sales.DAILY_NET_REVENUE, sales.SEEN_BOOKINGS],
    )
    assert layer.read(sales.SEEN_BOOKINGS).count() == 1
    assert spark.conf.getAll == conf_before


def test_stream_rejects_target_owned_by_another_stream(spark, awkward_shop, tmp_path):
    Layer(spark, tmp_path).publish(stream_id="another", batch_id=0)
    with pytest.raises(Exception, match="do not belong"):
        ingest.stream_fact_sessions(spark, awkward_shop, str(tmp_path))


def test_stream_reads_only_published_raw_data(spark, tmp_path):
    raw = str(tmp_path / "raw")
    target = str(tmp_path / "target")
    layer = Layer(spark, raw)

    def create_session_df(session_id):
        return create_local_df(spark, [(session_id, *[None] * 8)], SESSIONS.schema)

    def stream_session_ids():
        return [
            row[0]
            for row in collect_sorted_rows(
                ingest.stream_fact_sessions(spark, raw, target)
            )
        ]

    for session_id in (1, 2):
        layer.replace(SESSIONS.name, create_session_df(session_id))
        layer.publish()
    Layer(spark, raw).append(SESSIONS.name, create_session_df(3))
    layer.append(SESSIONS.name, create_session_df(4))
    assert stream_session_ids() == [2]
    layer.upsert(SESSIONS.name, create_session_df(5), [SESSIONS.key])
    layer.publish()
    assert stream_session_ids() == stream_session_ids() == [2, 4, 5]
    assert Layer(spark, target).release == 2
    assert sales.stream_daily_net_revenue(spark, raw).isEmpty()


@pytest.mark.parametrize(
    "stream", [traffic.stream_hourly_traffic, traffic.stream_session_progress]
)
def test_batch_with_old_session_prunes_history_reads(
    spark, tmp_path, monkeypatch, stream
):
    pageviews = [
        (i, at("2014-01-01") + timedelta(hours=i), i % 2 * i) for i in range(20_000)
    ]
    target = str(tmp_path / "target")
    stream(
        spark, write_shop_tables(tmp_path, website_pageviews=pageviews[:-10]), target
    )

    original_read = Layer.read
    filtered_row_counts = []

    def counting_read(layer, name, where=None):
        filtered_row_counts.append(
            original_read(layer, name, where).count() if where else 0
        )
        return original_read(layer, name, where)

    monkeypatch.setattr(Layer, "read", counting_read)
    result_df = stream(
        spark, append_parquet_files(tmp_path, website_pageviews=pageviews[-20:]), target
    )
    assert result_df.selectExpr("sum(pageviews)").first()[0] == 20_000
    assert 0 < sum(filtered_row_counts) <= 20
