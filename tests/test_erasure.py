"""Tests that erasure deletes expired users from raw and fact tables and retains all others."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.plans.build import build_star
from footfall.plans.erasure import erase_expired_users, superseded_folders
from footfall.sources.layer import Layer
from footfall.sources.schemas import RAW_TABLES
from footfall.sources.tables import RawTables
from tests.support import at, collect_sorted_rows, write_shop_tables

EXPECTED_REPORT = [
    ("order_item_refunds", 3, 2, 1, 2),
    ("order_items", 2, 1, 1, 1),
    ("shop_orders", 3, 2, 1, 2),
    ("website_pageviews", 5, 2, 3, 1),
    ("website_sessions", 7, 3, 4, 2),
]


@pytest.fixture
def shop(tmp_path):
    """Write a dataset in which user 1 has expired. Negative ids mark exactly the rows to erase."""
    before_cutoff = at("2013-04-30 23:59:59")
    cutoff = at("2013-05-01")
    expired = [(-1, before_cutoff, 1), (-1, before_cutoff, 1), (-2, None, 1)]
    return write_shop_tables(
        tmp_path / "shop",
        website_sessions=[
            *expired,
            (3, before_cutoff, 2),
            (4, cutoff, 2),
            (5, None, 3),
            (6, before_cutoff, None),
        ],
        website_pageviews=[
            (-1, None, -2),
            (-1, None, -2),
            (2, before_cutoff, 3),
            (2, before_cutoff, 3),
            (3, before_cutoff),
        ],
        shop_orders=[(-1, cutoff, -1, 2), (-2, None, 4, 1), (3, before_cutoff)],
        order_items=[(-1, None, -2), (2, None, 3)],
        order_item_refunds=[(-1, None, -1, 3), (-2, None, 2, -1), (3, before_cutoff)],
    )


def find_files_with_erased_rows(data_dir):
    files = (file for file in Path(data_dir).rglob("*.parquet") if file.is_file())
    return {
        file
        for file in files
        if any(key < 0 for key in pq.read_table(file)[0].to_pylist())
    }


def test_new_target_contains_no_erased_rows(spark, shop, tmp_path):
    target = str(tmp_path / "retained")
    source_files = find_files_with_erased_rows(shop)
    assert (
        collect_sorted_rows(erase_expired_users(spark, shop, target)) == EXPECTED_REPORT
    )
    assert not find_files_with_erased_rows(target)
    assert find_files_with_erased_rows(shop) == source_files

    expected_rerun = [
        (name, rows_after, 0, rows_after, 0)
        for name, _, _, rows_after, _ in EXPECTED_REPORT
    ]
    assert (
        collect_sorted_rows(erase_expired_users(spark, shop, target)) == expected_rerun
    )
    assert superseded_folders(spark, target).isEmpty()


def test_rerun_completes_interrupted_erasure_and_lists_superseded_folders(
    spark, shop, tmp_path, stop_at_publish
):
    target = str(tmp_path / "warehouse")
    raw_layer = Layer(spark, f"{target}/raw")
    raw_layer.replace_all(
        {table.name: RawTables(spark, shop)[table] for table in RAW_TABLES}
    )
    raw_layer.publish()
    build_star(spark, f"{target}/raw", f"{target}/star")
    with stop_at_publish(2):
        erase_expired_users(spark, shop, target)
    assert (
        collect_sorted_rows(erase_expired_users(spark, shop, target)) == EXPECTED_REPORT
    )

    superseded_dirs = {
        Path(path) for (path,) in superseded_folders(spark, target).collect()
    }
    dirs_with_erased_rows = {
        file.parent for file in find_files_with_erased_rows(target)
    }
    assert len(dirs_with_erased_rows) == 10 and dirs_with_erased_rows <= superseded_dirs
    with pytest.raises(ValueError, match="one layer"):
        erase_expired_users(spark, shop, f"{target}/raw")
