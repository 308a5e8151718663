"""Command-line interface: ``python -m footfall JOB SOURCE [TARGET] [OPTIONS]``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import footfall
from footfall.errors import CheckFailed
from footfall.jobs import JOBS, JOBS_BY_CATEGORY, Job
from footfall.rules import Rules
from footfall.session import build_session
from footfall.star.model import StarSource, open_star
from footfall.star.semantic import Slicers, drill_through
from footfall.streaming.runner import Pace

# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
_OPTION_TYPES = {
    str: {"required": True},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"nargs": "+", "type": int},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print or write its result. Return exit code 1 if a data quality check fails."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        result_df = _run_job(build_session(dict(args.conf)), JOBS[args.job], args)
    except CheckFailed as error:
        print(f"Check failed: {error}", file=sys.stderr)
        return 1
    except ValueError as error:
        parser.error(str(error))
    if args.output:
        result_df.write.parquet(args.output)
    elif args.show:
        result_df.orderBy(result_df.columns[:2]).show(args.show, truncate=60)
    return int(
        "passed" in result_df.columns and not result_df.filter("NOT passed").isEmpty()
    )


def _run_job(spark: SparkSession, job: Job, args: argparse.Namespace) -> DataFrame:
    _, source_param, *params = inspect.signature(job).parameters.values()
    param_names = [param.name for param in params]
    job_kwargs = {name: getattr(args, name) for name in param_names if name in args}
    if "pace" in param_names:
        job_kwargs["pace"] = Pace(every=args.every, max_files=args.max_files)

    source = args.source
    if source_param.annotation == StarSource:
        source = open_star(spark, source, getattr(args, "rules", None))
        if args.start or args.end or args.pick:
            slicers = Slicers(args.start, args.end, **dict(args.pick))
            if "slicers" in param_names:
                job_kwargs["slicers"] = slicers
            else:
                source = drill_through(source, slicers)
    return job(spark, source, **job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m footfall",
        description=footfall.__doc__,
        epilog="\n\n".join(
            _format_job_list(category, jobs)
            for category, jobs in JOBS_BY_CATEGORY.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job",
        required=True,
        metavar="JOB",
        help="a job from below; JOB --help describes it",
    )
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=parser.formatter_class,
        )
        _add_job_options(subparser, job)
        _add_general_options(subparser)
    return parser


def _format_job_list(category: str, jobs: Sequence[Job]) -> str:
    lines = (
        f"  {job.__name__:31}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
    )
    return "\n".join([f"{category}:", *lines])


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    _, source_param, *params = inspect.signature(job).parameters.values()
    param_types = {param.annotation for param in (source_param, *params)}
    add = parser.add_argument
    add("source", metavar=source_param.name.upper(), help="the location to read")
    for param in params:
        if param.name == "target":
            add(
                "target",
                metavar="TARGET",
                nargs="?",
                help="where the job keeps its tables",
            )
        elif param.name == "old_rules":
            add(
                "--old-rules",
                type=_rules_file,
                default=argparse.SUPPRESS,
                help="a JSON file",
            )
        elif param.annotation in _OPTION_TYPES:
            default = None if param.default is param.empty else param.default
            flag = f"--{param.name.replace('_', '-')}"
            help_text = "default: %(default)s" if default else None
            add(
                flag, default=default, help=help_text, **_OPTION_TYPES[param.annotation]
            )
    if param_types & {StarSource, Rules, Rules | None}:
        add(
            "--rules",
            type=_rules_file,
            default=argparse.SUPPRESS,
            help="a JSON file of own rules",
        )
    if StarSource in param_types:
        add("--start", type=date.fromisoformat, help="only sessions from this day on")
        add("--end", type=date.fromisoformat, help="only sessions up to this day")
        add(
            "--pick",
            type=_pick,
            action="append",
            default=[],
            metavar="DIMENSION=VALUE,...",
        )
    if Pace in param_types:
        add(
            "--every",
            help="keep running, with a batch at this interval, such as '1 minute'",
        )
        add("--max-files", type=int, help="the most files in one batch")


def _add_general_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--output", help="write the result to this new Parquet folder")
    add(
        "--show",
        type=int,
        default=50,
        help="else print so many rows of it (default: 50)",
    )
    add(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="SPARK_SETTING=VALUE",
    )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _pick(text: str) -> tuple[str, list[str]]:
    dimension, values = _setting(text)
    return dimension, values.split(",")


def _rules_file(path: str) -> Rules:
    try:
        return Rules.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {error}") from error
