"""The incremental refresh matches a full rebuild, updates only affected days, and is idempotent."""

from datetime import date

import pytest

from footfall.operators import frames
from footfall.operators.changes import apply_changes_nearby, to_change_set
from footfall.plans.incremental import DAILY_SALES, REFRESHED_DAYS, refresh_incremental
from footfall.plans.merges import IGNORED_LINES
from footfall.scratch import stages
from footfall.sources.layer import Layer
from footfall.sources.schemas import RAW_TABLES
from footfall.sources.tables import RawTables
from footfall.star.model import FACT_PAGEVIEWS, RAW_SOURCE_BY_TABLE, Star
from tests.support import (
    at,
    build_landing_rows,
    collect_sorted_rows,
    write_shop_tables,
    written_plans,
)

DATA_TABLES = [DAILY_SALES, *RAW_SOURCE_BY_TABLE, *(table.name for table in RAW_TABLES)]

# Upload 1 reassigns a session's first pageview to another session and adds orphan rows.
# Upload 2 adds their missing parents and corrects a session. Upload 3 moves an item to another order.
UPLOADS = build_landing_rows(
    (
        1,
        "website_pageviews.csv",
        ["header", "1,2015-05-02 08:00:00,2,/home", "9,,5,/cart", "x"],
    ),
    (1, "order_item_refunds.csv", ["header", "1,,,20,4.00", ",,,20,9.00"]),
    (1, "website_sessions.csv", ["header", "3,2015-05-03 09:00:00,,,,,,tablet,"]),
    (
        2,
        "website_sessions.csv",
        ["header", "3,2015-05-06 09:00:00,,,,,,Mobile,", "5,,,,,,,,"],
    ),
    (2, "orders.csv", ["header", "20,,5,,,,30.00,"]),
    (3, "order_items.csv", ["header", "1,,20,,,,"]),
)
EXPECTED_SUMMARY = [
    (date(2015, 5, 1), "direct", None, 1, 1, 1, 0, 0, 0, 0),
    (date(2015, 5, 2), "direct", None, 1, 0, 2, 0, 0, 0, 0),
    (date(2015, 5, 4), "direct", None, 1, 0, 0, 0, 0, 0, 0),
    (date(2015, 5, 6), "direct", "mobile", 1, 0, 0, 1, 0, 50, 0),
    (None, "direct", None, 1, 1, 1, 1, 1, 30, 4),
]


@pytest.fixture
def shop(tmp_path):
    return write_shop_tables(
        tmp_path / "shop",
        website_sessions=[
            (day, at(f"2015-05-0{day} 09:00")) for day in (1, 2, 2, 3, 4)
        ],
        website_pageviews=[
            (1, at("2015-05-01 09:00"), 1, "/home"),
            (2, at("2015-05-01 09:01"), 1, "/cart"),
            (3, at("2015-05-02 09:00"), 2, "/cart"),
        ],
        shop_orders=[(10, None, 3, None, None, None, 50)],
        order_items=[(1, None, 10)],
        landing_lines=UPLOADS,
    )


def assert_star_matches_full_rebuild(spark, target):
    layer = Layer(spark, target)
    rebuilt = Star.from_raw(spark, RawTables(spark, target))
    for name in RAW_SOURCE_BY_TABLE:
        expected = (
            rebuilt.numbered_pageviews()
            if name == FACT_PAGEVIEWS
            else rebuilt.table(name)
        )
        assert collect_sorted_rows(layer.read(name)) == collect_sorted_rows(
            expected
        ), name


def get_files_by_table(spark, target):
    layer = Layer(spark, target)
    return {name: set(layer.read(name).inputFiles()) for name in DATA_TABLES}


def test_sequential_uploads_refresh_only_affected_days(spark, shop, tmp_path):
    target = str(tmp_path / "warehouse")
    landing_paths = {
        n: write_shop_tables(
            tmp_path / str(n), landing_lines=[line for line in UPLOADS if line[1] == n]
        )
        for n in (1, 2, 3)
    }

    def refresh_and_get_days(upload_id):
        refresh_incremental(spark, shop, target, landing_paths[upload_id])
        return [
            day and day.day
            for day, _ in collect_sorted_rows(Layer(spark, target).read(REFRESHED_DAYS))
        ]

    assert [refresh_and_get_days(n) for n in landing_paths] == [
        [1, 2, 3],
        [3, 6, None],
        [6, None],
    ]
    assert (
        collect_sorted_rows(Layer(spark, target).read(DAILY_SALES)) == EXPECTED_SUMMARY
    )
    assert_star_matches_full_rebuild(spark, target)

    files = get_files_by_table(spark, target)
    assert refresh_and_get_days(1) == []
    assert get_files_by_table(spark, target) == files
    ignored_df = Layer(spark, target).read(IGNORED_LINES)
    assert collect_sorted_rows(ignored_df.select("reason")) == [
        ("field_count",),
        ("null_key",),
    ]


def test_batched_uploads_apply_after_interrupted_refresh(
    spark, shop, tmp_path, stop_at_publish
):
    target = str(tmp_path / "warehouse")
    with stop_at_publish(2):
        refresh_incremental(spark, shop, target)
    layer = Layer(spark, target)
    assert layer.read(FACT_PAGEVIEWS).count() == 3
    assert collect_sorted_rows(
        layer.read(DAILY_SALES).selectExpr("sum(pageviews)")
    ) == [(3,)]

    assert (
        collect_sorted_rows(refresh_incremental(spark, shop, target))
        == EXPECTED_SUMMARY
    )
    assert_star_matches_full_rebuild(spark, target)


def test_star_matches_full_rebuild_on_edge_cases(strained, awkward_shop, tmp_path):
    refresh_incremental(strained, awkward_shop, str(tmp_path))
    assert_star_matches_full_rebuild(strained, str(tmp_path))


def test_duplicates_are_detected_once_by_key(spark, shop, tmp_path):
    with written_plans() as plans:
        assert (
            collect_sorted_rows(
                refresh_incremental(spark, shop, str(tmp_path / "warehouse"))
            )
            == EXPECTED_SUMMARY
        )
    full_row_dedup_plans = [
        plan for plan in plans if "partial_first(http_referer" in plan
    ]
    assert full_row_dedup_plans and all(
        "BroadcastHashJoin LeftSemi" in plan for plan in full_row_dedup_plans
    )
    assert not any("surplus#" in plan for plan in plans)


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_removes_duplicates_above_and_below_broadcast_threshold(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    rows = [(1, "a"), (2, None), (2, None), (2, None), (None, "b")]
    with stages() as stage:
        deduplicated_df = frames.deduplicate_stored_table(
            frames.create_local_df(spark, rows, "id long, v string"), stage
        )
        assert collect_sorted_rows(deduplicated_df) == [(1, "a"), (2, None)]


@pytest.mark.parametrize("changed", [[], [2, 9], [2, None]])
def test_applying_changes_preserves_unaffected_rows(strained, changed):
    existing = dict.fromkeys([1, 2, 3, None], "old")
    updates = dict.fromkeys(changed, "new")
    existing_df, updates_df = (
        frames.create_local_df(strained, records.items(), "id long, v string")
        for records in (existing, updates)
    )
    actual = apply_changes_nearby(
        existing_df, to_change_set(updates_df, 1), ["id"], 1
    ).collect()
    assert dict(actual) == existing | updates and len(actual) == len(existing | updates)
