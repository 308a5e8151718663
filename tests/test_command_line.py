"""Tests for running jobs from the command line."""

import json

import pytest

from footfall.command_line import main
from footfall.jobs import JOBS
from footfall.sources.layer import Layer
from tests.support import at, collect_sorted_rows, write_shop_tables


def test_report_is_printed_or_written(spark, generated_shop, tmp_path, capsys):
    assert main(["funnel_overall", generated_shop]) == 0
    assert "Product Page" in capsys.readouterr().out
    assert main(["dim_product", generated_shop, "--output", str(tmp_path / "out")]) == 0
    assert "product_name" in spark.read.parquet(str(tmp_path / "out")).columns


def test_job_writes_to_target_path(spark, empty_shop, tmp_path):
    assert main(["approx_users", empty_shop, str(tmp_path)]) == 0
    assert Layer(spark, tmp_path).release == 1


def test_exit_code_reflects_check_results(spark, awkward_shop, empty_shop):
    assert main(["check_raw_layer", empty_shop]) == 0
    assert main(["check_raw_layer", awkward_shop]) == 1


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job with CLI options on a three-session dataset."""
    sessions = [
        (1, at("2014-05-31"), 5, 0, "newsletter", None, None, "mobile"),
        (2, at("2014-06-01"), 5, 1, "newsletter", None, None, "Mobile"),
        (3, at("2014-06-03"), 6, 1),
    ]
    shop = write_shop_tables(tmp_path, website_sessions=sessions)
    output_path = str(tmp_path / "out")

    def run_job(job, options):
        assert main([job, shop, *options.split(), "--output", output_path]) == 0
        return collect_sorted_rows(spark.read.parquet(output_path))

    return run_job


def test_job_parameters_are_exposed_as_cli_options(run):
    assert [row[1:] for row in run("rolling_active_users", "--spans 2 3")][-1] == (1, 2)


def test_slicers_apply_to_any_report(run):
    actual = run("sessions_by_device", "--end 2014-06-02 --pick is_repeat_session=1,2")
    assert actual == [("mobile", 1, 100.0)]


def test_semantic_model_query_with_custom_rules(run, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps({"sources": [{"label": "mail", "utm_source": "newsletter"}]})
    )
    query_args = (
        "--measures sessions users --by traffic_source_type --pick device_type=mobile"
    )
    assert run("semantic_model_query", f"{query_args} --rules {rules_path}") == [
        ("mail", 2, 1)
    ]


def test_unknown_dimension_exits_and_lists_valid_dimensions(run, capsys):
    with pytest.raises(SystemExit):
        run("kpi_traffic", "--pick device=mobile")
    assert "device_type" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "here"],
        ["top_campaigns", "here", "there"],
        ["score_sessions", "here"],
        ["kpi_traffic", "here", "--rules", "no-such-file.json"],
    ],
)
def test_invalid_arguments_exit_with_usage(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage:" in capsys.readouterr().err
