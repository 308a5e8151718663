"""Incremental merges match a full rebuild, minimize writes, and are idempotent."""

import random
from datetime import date, timedelta
from decimal import Decimal

from footfall.operators.frames import create_local_df
from footfall.plain_sql import plain_sql
from footfall.plans.merges import (
    IGNORED_LINES,
    add_pageviews,
    merge_pageviews,
    restate_order_months,
    upsert_sessions,
)
from footfall.sources.layer import Layer
from footfall.sources.schemas import PAGEVIEWS, SESSIONS
from footfall.sources.tables import RawTables
from footfall.star.facts import fact_orders, fact_pageviews, number_pageviews
from footfall.star.model import FACT_ORDERS, FACT_PAGEVIEWS
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    build_landing_rows,
    collect_sorted_rows,
    write_shop_tables,
)


def get_table_files(spark, location, table):
    return set(Layer(spark, location).read(table).inputFiles())


def test_session_upsert_is_atomic_and_idempotent(spark, tmp_path, stop_at_publish):
    session_users = [(1, 5), (2, 6), (2, ""), (3, 7), ("", 8), (3, "x")]
    lines = ["header", *(f"{key},,{user},,,,,," for key, user in session_users)]
    shop = write_shop_tables(
        tmp_path / "shop",
        website_sessions=[(1, None, 5), (2, None, 6), (2, None, 6), (4, None, 9)],
    )
    upload = build_landing_rows((1, SESSIONS.file_name, lines))
    landing = write_shop_tables(tmp_path / "landing", landing_lines=upload)
    target = str(tmp_path / "target")

    def read_stored_sessions():
        return collect_sorted_rows(
            Layer(spark, target).read(SESSIONS.name).select(SESSIONS.key, "user_id")
        )

    upsert_sessions(spark, shop, target)
    with stop_at_publish():
        upsert_sessions(spark, shop, target, landing)
    assert read_stored_sessions() == [(1, 5), (2, 6), (4, 9)]

    merged_df = upsert_sessions(spark, shop, target, landing)
    assert [row[-1] for row in collect_sorted_rows(merged_df)] == [
        "unchanged",
        "updated",
        "inserted",
        "unchanged",
    ]
    assert read_stored_sessions() == [(1, 5), (2, None), (3, 7), (4, 9)]
    ignored_df = Layer(spark, target).read(IGNORED_LINES).select("line_no", "reason")
    assert collect_sorted_rows(ignored_df) == [(6, "null_key"), (7, "bad_value")]

    files = get_table_files(spark, target, SESSIONS.name)
    rerun_df = upsert_sessions(spark, shop, target, landing)
    assert {row.merge_result for row in rerun_df.collect()} == {"unchanged"}
    assert get_table_files(spark, target, SESSIONS.name) == files


def test_restatement_moves_order_and_preserves_unaffected_months(
    spark, tmp_path, stop_at_publish
):
    orders = [
        (key, day and at(day), 1, 1, 1, 1, Decimal(10), Decimal(4))
        for key, day in enumerate(["2015-01-05", "2015-02-05", "2015-03-05", None])
    ]
    lines = ["header", "1,2015-03-09 00:00:00,1,1,1,1,20.005,5", "9,,1,1,1,1,7,"]
    shop = write_shop_tables(tmp_path / "shop", shop_orders=orders)
    landing = write_shop_tables(
        tmp_path / "landing", landing_lines=build_landing_rows((1, "orders.csv", lines))
    )
    target = str(tmp_path / "target")

    restate_order_months(spark, shop, target)
    files_before = get_table_files(spark, target, FACT_ORDERS)
    with stop_at_publish():
        restate_order_months(spark, shop, target, landing)
    assert get_table_files(spark, target, FACT_ORDERS) == files_before

    for _ in range(2):
        assert collect_sorted_rows(
            restate_order_months(spark, shop, target, landing)
        ) == [
            (date(2015, 1, 1), 1, 0, 10, 6),
            (date(2015, 3, 1), 2, 1, Decimal("30.01"), Decimal("21.01")),
            (None, 2, 1, 17, 6),
        ]
    (unchanged_file,) = get_table_files(spark, target, FACT_ORDERS) & files_before
    assert "201501" in unchanged_file


def test_full_load_tables_can_be_updated_in_place(strained, awkward_shop, tmp_path):
    views = generate_edge_case_tables(seed=1)[PAGEVIEWS.name]
    initial_views = [v for v in views if v[0] % 3]
    late_views = {v for v in views if not v[0] % 3}
    initial_shop = write_shop_tables(
        tmp_path / "early", website_pageviews=initial_views
    )
    target = str(tmp_path / "target")
    layer = Layer(strained, target)
    layer.replace(SESSIONS.name, RawTables(strained, awkward_shop)[SESSIONS])
    layer.replace(FACT_ORDERS, fact_orders(strained, awkward_shop))
    layer.replace(FACT_PAGEVIEWS, fact_pageviews(strained, initial_shop))
    layer.publish()

    for job in (upsert_sessions, restate_order_months):
        result_df = job(strained, awkward_shop, target)
        assert_matches_sql(result_df.distinct(), plain_sql(job), awkward_shop)
    for parity in (0, 1):
        batch = [view for view in views if view[0] % 2 == parity]
        add_pageviews(
            strained,
            write_shop_tables(tmp_path / str(parity), website_pageviews=batch),
            target,
        )
    full_shop = write_shop_tables(
        tmp_path / "all", website_pageviews=[*initial_views, *late_views]
    )
    merged_df = Layer(strained, target).read(FACT_PAGEVIEWS)
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        fact_pageviews(strained, full_shop)
    )


def test_merging_out_of_order_batches_matches_full_rebuild(strained, tmp_path):
    views = generate_edge_case_tables(seed=2)[PAGEVIEWS.name]
    random.Random(0).shuffle(views)
    target = str(tmp_path / "fact")
    for batch in (views[:900], views[800:1500], views[1400:]):
        merge_pageviews(create_local_df(strained, batch, PAGEVIEWS.schema), target)
    rebuilt_df = fact_pageviews(
        strained, write_shop_tables(tmp_path / "shop", website_pageviews=set(views))
    )
    assert collect_sorted_rows(
        Layer(strained, target).read(FACT_PAGEVIEWS)
    ) == collect_sorted_rows(rebuilt_df)


def test_late_pageview_rewrites_only_renumbered_rows(spark, tmp_path, stop_at_publish):
    def create_pageviews_df(*rows):
        views = [
            (key, at(f"2015-01-01 {hour:02}:00"), session_id, "/a")
            for key, hour, session_id in rows
        ]
        return create_local_df(spark, views, PAGEVIEWS.schema)

    target = str(tmp_path)
    late_df = create_pageviews_df((6, 2, 7), (7, 0, None))
    merge_pageviews(
        create_pageviews_df((1, 1, 7), (2, 3, 7), (3, 1, 8), (4, 1, None)), target
    )
    files_before = get_table_files(spark, target, FACT_PAGEVIEWS)
    with stop_at_publish():
        merge_pageviews(late_df, target)
    assert get_table_files(spark, target, FACT_PAGEVIEWS) == files_before

    merged_df = merge_pageviews(late_df, target)
    page_orders = collect_sorted_rows(
        merged_df.select(PAGEVIEWS.key, "page_order", "previous_page_order")
    )
    assert page_orders == [
        (1, 1, 1),
        (2, 3, 2),
        (3, 1, 1),
        (4, 2, 1),
        (6, 2, None),
        (7, 1, None),
    ]
    files_after = get_table_files(spark, target, FACT_PAGEVIEWS)
    assert sorted(
        row[0] for row in spark.read.parquet(*files_after - files_before).collect()
    ) == [2, 4, 6, 7]

    merge_pageviews(late_df, target)
    assert get_table_files(spark, target, FACT_PAGEVIEWS) == files_after


def test_appending_to_long_session_numbers_only_new_pageview(
    strained, tmp_path, monkeypatch
):
    views = [
        (key, at("2015-01-01") + timedelta(minutes=key), 7, "/a")
        for key in range(3_000)
    ]
    merge_pageviews(
        create_local_df(strained, views[:-1], PAGEVIEWS.schema), str(tmp_path)
    )
    numbered_row_counts = []

    def spy_number_pageviews(df):
        numbered_row_counts.append(df.count())
        return number_pageviews(df)

    monkeypatch.setattr("footfall.plans.merges.number_pageviews", spy_number_pageviews)
    merged_df = merge_pageviews(
        create_local_df(strained, views[::2_999], PAGEVIEWS.schema), str(tmp_path)
    )
    assert numbered_row_counts == [1]
    assert collect_sorted_rows(
        merged_df.filter("previous_page_order IS NULL").select("page_order")
    ) == [(3_000,)]
