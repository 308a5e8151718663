"""End-to-end tests of the README's CLI workflow, from CSV files to a filtered report."""

import pytest

from footfall.command_line import main
from tests.support import collect_sorted_rows

NOON = "2015-05-01 12:00:00"

# Synthetic exports. The second contains duplicate rows, a corrected order and null ids.
UPLOADS = {
    "1/website_sessions.csv": [
        f"1,{NOON},5,0,,,,Mobile,\r",
        f"2,{NOON},6,0,,,,desktop,\r",
    ],
    "1/website_pageviews.csv": [
        f'1,{NOON},1,"/home"',
        f"2,{NOON},1,/cart",
        f"3,{NOON},2,/home",
    ],
    "1/orders.csv": [f"1,{NOON},1,5,1,1,10,4\r"],
    "2/website_sessions.csv": [
        f"1,{NOON},5,0,,,,Mobile,\r",
        f"NULL,{NOON},7,0,,,,mobile,\r",
    ],
    "2/website_pageviews.csv": [f"2,{NOON},1,/cart", f"N/A,{NOON},1,/billing"],
    "2/orders.csv": [f"1,{NOON},1,5,1,1,12,4\r", f",{NOON},1,5,1,1,99,4\r"],
    "2/order_item_refunds.csv": [f"1,{NOON},1,1,3\r"],
}


@pytest.fixture
def folder(spark, tmp_path):
    """Stage the exports in a temporary directory and return its path."""
    for name, lines in UPLOADS.items():
        file = tmp_path / "uploads" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes("\n".join(["header", *lines, ""]).encode())
    assert run_cli(f"stage_uploads {tmp_path}/uploads {tmp_path}/landing") == 0
    return tmp_path


def run_cli(command):
    return main(command.split())


def test_builds_report_model_from_overlapping_exports(spark, folder):
    query_args = (
        "--measures sessions pageviews orders refunds_usd revenue_usd --by entry_page"
    )
    slicer_args = "--start 2015-05-01 --pick device_type=mobile"
    for command in (
        f"refresh_warehouse {folder}/landing {folder} --latest-only",
        f"refresh_report_model {folder}/star {folder}/model",
        f"semantic_model_query {folder}/model {query_args} {slicer_args} --output {folder}/answer",
    ):
        assert run_cli(command) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/answer")) == [
        ("Home", 1, 2, 1, 3, 12)
    ]

    statement = (
        "SELECT sum(order_revenue_usd) AS usd FROM fact_orders WHERE order_id = 1"
    )
    assert (
        main(
            [
                "run_sql",
                f"{folder}/star",
                "--statement",
                statement,
                f"--output={folder}/sql",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/sql")) == [(12,)]


def test_report_model_refresh_fails_on_unresolved_key_conflicts(folder, capsys):
    assert run_cli(f"refresh_warehouse {folder}/landing {folder}") == 0
    assert run_cli(f"refresh_report_model {folder}/star {folder}/model") == 1
    assert "{'fact_orders': 1}" in capsys.readouterr().err
    assert not (folder / "model/_releases").exists()
