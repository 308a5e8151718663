"""Tests for CSV upload ingestion. All malformed lines are synthetic test data."""

from decimal import Decimal

import pytest

from footfall.operators.frames import create_local_df
from footfall.plans.load import FIRST_BAD_LINE, LOAD_REPORT, csv_quarantine, load_raw
from footfall.quality.uploads import csv_header_check
from footfall.sources.csv_files import stage_uploads
from footfall.sources.csv_lines import (
    NULL_TOKENS,
    csv_scan_lf_quoted,
    good_rows,
    parse_lines,
    parsed_uploads,
)
from footfall.sources.layer import Layer
from footfall.sources.schemas import (
    LANDING_SCHEMA,
    PAGEVIEWS,
    PRODUCTS,
    RAW_TABLES,
    REFUNDS,
)
from footfall.sources.tables import RawTables, read_landing
from tests.support import (
    at,
    build_landing_rows,
    collect_sorted_rows,
    settings,
    write_shop_tables,
)

NOON = "2015-05-01 12:00:00"


def parse_csv_lines(spark, table, lines):
    rows = build_landing_rows((1, table.file_name, ["header", *lines]))
    landing_df = create_local_df(spark, rows, LANDING_SCHEMA)
    return parse_lines(landing_df, table).orderBy("line_no").collect()


def test_null_tokens_apply_to_every_type(spark):
    lines = [",".join([f" {token} "] * 5) + "\r" for token in NULL_TOKENS]
    for row in parse_csv_lines(spark, REFUNDS, lines):
        assert [row[column] for column in [*REFUNDS.columns, "reason"]] == [None] * 6


def test_quotes_are_literal_in_crlf_files(spark):
    names = {
        ' "Kite" \r': '"Kite"',
        "Null\r": "Null",
        "two\r\r": "two\r",
        "\ttab": "\ttab",
    }
    rows = parse_csv_lines(spark, PRODUCTS, [f"1,{NOON},{text}" for text in names])
    assert [row.product_name for row in rows] == list(names.values())


def test_quoted_fields(spark):
    urls = {
        '"/a,b"': "/a,b",
        '  " /a " ': " /a ",
        '"say ""hi"""': 'say "hi"',
        '""""': '"',
        '/a"b""': '/a"b""',
        '"/a\\"': "/a\\",
        '"NULL"': None,
        '""': None,
        '" NULL"': " NULL",
        "/cr\r": "/cr\r",
        '"' + 'x"",' * 50_000 + '"': 'x",' * 50_000,
    }
    rows = parse_csv_lines(spark, PAGEVIEWS, [f'"1",{NOON},2,{text}' for text in urls])
    assert [row.pageview_url for row in rows] == list(urls.values())
    assert {row.reason for row in rows} == {None}


def test_reports_first_parse_error_per_line(spark):
    expected_errors = {
        f'1,{NOON},2,"/open': ("quoting", None),
        f'1,{NOON},2,"/a"b': ("quoting", None),
        f'1,{NOON},2,"/a""': ("quoting", None),
        f'x,"{NOON},2': ("quoting", None),
        "": ("field_count", None),
        f"x,{NOON},2,/a,": ("field_count", None),
        "x,never,2,/a": ("bad_value", "website_pageview_id"),
        "1,2015-02-29 00:00:00,x,/a": ("bad_value", "created_at"),
        f'1,{NOON}," 2",/a': ("bad_value", "website_session_id"),
        f"1,{NOON},9223372036854775808,/a": ("bad_value", "website_session_id"),
    }
    rows = parse_csv_lines(spark, PAGEVIEWS, expected_errors)
    assert [(row.reason, row.bad_column) for row in rows] == list(
        expected_errors.values()
    )


def test_amounts_are_rounded_before_range_check(spark):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "007": "7",
        "99999999.994": "99999999.99",
    }
    invalid = ["99999999.995", "1e2", "1.", ".5", "+1", "$1"]
    rows = parse_csv_lines(
        spark, REFUNDS, [f"1,{NOON},2,3,{text}" for text in [*amounts, *invalid]]
    )
    assert [row.refund_amount_usd for row in rows[:4]] == list(
        map(Decimal, amounts.values())
    )
    assert {row.bad_column for row in rows[4:]} == {"refund_amount_usd"}


@pytest.fixture
def uploads(tmp_path):
    lines = build_landing_rows(
        (
            1,
            "products.csv",
            ["header", f"1,{NOON},Kite\r", f"1,{NOON},Kite\r", "NULL,,Top\r"],
        ),
        (2, "products.csv", ["header", f"2,{NOON},Drum\r", "3,soon,Ball\r", "4\r"]),
        (3, "products.csv", ["header"]),
        (3, "notes.txt", ["header", "ignored"]),
    )
    return write_shop_tables(tmp_path / "landing", landing_lines=lines)


def test_malformed_line_aborts_file_load(spark, uploads, tmp_path):
    raw_path = str(tmp_path / "raw")
    assert collect_sorted_rows(load_raw(spark, uploads, raw_path)) == [
        (1, "products.csv", 3, 0, "loaded", 3, 2),
        (2, "products.csv", 3, 2, "aborted", 0, 0),
        (3, "products.csv", 0, 0, "loaded", 0, 0),
    ]
    tables = RawTables(spark, raw_path)
    assert collect_sorted_rows(tables[PRODUCTS]) == [(1, at(NOON), "Kite")] * 2 + [
        (None, None, "Top")
    ]
    assert [tables[table].schema for table in RAW_TABLES] == [
        table.schema for table in RAW_TABLES
    ]
    aborted = (
        Layer(spark, raw_path).read(LOAD_REPORT).filter("status = 'aborted'").first()
    )
    assert tuple(aborted[FIRST_BAD_LINE]) == (
        3,
        "bad_value",
        "created_at",
        "3,soon,Ball\r",
    )


@pytest.mark.parametrize(("job", "rows"), [(load_raw, 3), (csv_quarantine, 4)])
def test_reload_is_idempotent_after_interrupted_publish(
    spark, uploads, tmp_path, stop_at_publish, job, rows
):
    raw_path = str(tmp_path / "raw")
    job(spark, uploads, raw_path)
    with stop_at_publish():
        job(spark, uploads, raw_path)
    assert RawTables(spark, raw_path)[PRODUCTS].count() == rows
    job(spark, uploads, raw_path)
    assert RawTables(spark, raw_path)[PRODUCTS].count() == rows


def test_headers_are_compared_by_position(spark, tmp_path):
    lines = build_landing_rows(
        (
            1,
            "products.csv",
            ['\N{BYTE ORDER MARK}"PRODUCT_ID", created_at ,product_name\r'],
        ),
        (2, "products.csv", ["product_id,product_name\r"]),
        (3, "products.csv", ["product_id,created_at,product_name,"]),
    )
    assert collect_sorted_rows(
        csv_header_check(spark, write_shop_tables(tmp_path, landing_lines=lines))
    ) == [
        (2, "products.csv", 2, "created_at", "product_name"),
        (2, "products.csv", 3, "product_name", None),
        (3, "products.csv", 4, None, ""),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = [
        (9, "products.csv", ["header\r", f"1,{NOON},Kite\r", "", "lone\rreturn\r"]),
        (
            10,
            "website_pageviews.csv",
            ["header", *(f'{n},{NOON},1,"/é{n}"' for n in range(900))],
        ),
    ]
    for upload_id, name, lines in files:
        upload_dir = tmp_path / "my uploads" / str(upload_id)
        upload_dir.mkdir(parents=True)
        (upload_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())

    landing_path = str(tmp_path / "landing")
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 2_000,
        "spark.sql.files.openCostInBytes": 0,
    }
    with settings(spark, split_conf):
        staged_files_df = stage_uploads(
            spark, str(tmp_path / "my uploads"), landing_path
        )
    sizes = [
        (tmp_path / "my uploads" / str(n) / name).stat().st_size for n, name, _ in files
    ]
    assert collect_sorted_rows(staged_files_df) == [
        (9, "products.csv", 4, sizes[0]),
        (10, "website_pageviews.csv", 901, sizes[1]),
    ]
    assert collect_sorted_rows(read_landing(spark, landing_path)) == build_landing_rows(
        *files
    )
    assert csv_scan_lf_quoted(spark, landing_path).count() == 900


def test_staging_preserves_boms_blank_lines_and_unterminated_last_lines(
    spark, tmp_path
):
    contents = [
        "\ufeffid\r\n\n 1\r2 \n",
        "\ufeffid\n\ufeffé",
        "id\n\n",
        "\ufeff\n",
        "id",
    ]
    for upload_id, content in enumerate(contents):
        (tmp_path / "uploads" / str(upload_id)).mkdir(parents=True)
        (tmp_path / "uploads" / str(upload_id) / "orders.csv").write_bytes(
            content.encode()
        )
    landing_path = str(tmp_path / "landing")
    stage_uploads(spark, str(tmp_path / "uploads"), landing_path)
    lines_per_file = (content.removesuffix("\n").split("\n") for content in contents)
    files = (
        (upload_id, "orders.csv", lines)
        for upload_id, lines in enumerate(lines_per_file)
    )
    assert collect_sorted_rows(read_landing(spark, landing_path)) == build_landing_rows(
        *files
    )


def test_each_table_reads_only_its_own_parsed_lines(spark):
    files = [(1, table.file_name, ["header", f"1,{NOON},Kite"]) for table in RAW_TABLES]
    with parsed_uploads(
        create_local_df(spark, build_landing_rows(*files), LANDING_SCHEMA)
    ) as parsed_df:
        products_df = good_rows(parsed_df, PRODUCTS)
        assert collect_sorted_rows(products_df) == [(1, at(NOON), "Kite")]
        assert len({file.rpartition("/")[0] for file in products_df.inputFiles()}) == 1
        assert len({file.rpartition("/")[0] for file in parsed_df.inputFiles()}) == 6
