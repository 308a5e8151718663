"""End-to-end pipeline from uploaded files to the channel report, resumable at every stage."""

import logging

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import named_columns
from footfall.functions.numbers import rounded_percent
from footfall.operators.skew import salted_join
from footfall.plans.build import write_star_tables
from footfall.plans.load import write_raw_tables
from footfall.quality.raw import check_raw_layer
from footfall.quality.star import validate_star
from footfall.rules import DEFAULT_RULES, Rules
from footfall.scratch import new_scratch_path
from footfall.sources.layer import Layer
from footfall.sources.tables import RawTables, read_landing
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE
from footfall.star.model import Star, open_star

log = logging.getLogger(__name__)

CHECKS = "checks"
CHANNEL_REPORT = "channel_report"


def refresh_warehouse(
    spark: SparkSession,
    landing: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    latest_only: bool = False,
    partition_by_day: bool = False,
) -> DataFrame:
    """Load, check, build, validate and report, writing one layer per stage under ``target``.

    Each stage publishes with its refresh number, and a refresh is complete once its report is
    published. An interrupted refresh therefore resumes at its first incomplete stage; otherwise a
    new refresh starts. Failed raw checks are recorded but do not stop the pipeline.
    See ``load_raw`` and ``build_star`` for the options.
    """
    target = target or new_scratch_path(spark, "warehouse")
    raw_path = f"{target}/raw"
    star_path = f"{target}/star"
    report_path = f"{target}/report"

    def write_raw(layer: Layer) -> None:
        write_raw_tables(read_landing(spark, landing), layer, latest_only)

    def write_raw_checks(layer: Layer) -> None:
        layer.replace(CHECKS, check_raw_layer(spark, raw_path).coalesce(1))

    def write_star(layer: Layer) -> None:
        write_star_tables(RawTables(spark, raw_path), layer, rules, partition_by_day)

    def write_star_checks(layer: Layer) -> None:
        layer.replace(CHECKS, validate_star(spark, star_path))

    def write_report(layer: Layer) -> None:
        layer.replace(CHANNEL_REPORT, channel_report(open_star(spark, star_path)))

    stages = {
        raw_path: write_raw,
        f"{raw_path}_checks": write_raw_checks,
        star_path: write_star,
        f"{star_path}_checks": write_star_checks,
        report_path: write_report,
    }
    refresh_number = Layer(spark, report_path).release + 1
    for stage_path, write_stage in stages.items():
        layer = Layer(spark, stage_path)
        if layer.notes.get("refresh") == refresh_number:
            log.info("Refresh %d has already written %s", refresh_number, stage_path)
            continue
        write_stage(layer)
        layer.publish(refresh=refresh_number, rules=rules.to_json())
    return layer.read(CHANNEL_REPORT)


def channel_report(star: Star) -> DataFrame:
    """Return distinct session, pageview and order counts and conversion rate per traffic source.

    Overlapping uploads can contain conflicting versions of an id, so rows sharing an id are not
    assumed to be exact duplicates: an id counts once under each source that any version maps to.
    """
    sessions = star.sessions.select(SESSION_ID, TRAFFIC_SOURCE).dropna().distinct()
    report = sessions.groupBy(TRAFFIC_SOURCE).agg(*named_columns(sessions="count(*)"))
    for name, fact_df in (("pageviews", star.pageviews), ("orders", star.orders)):
        primary_key = fact_df.columns[0]
        joined_df = salted_join(
            fact_df.select(primary_key, SESSION_ID), sessions, SESSION_ID, "inner"
        )
        counts = joined_df.groupBy(TRAFFIC_SOURCE).agg(
            *named_columns(**{name: f"count(DISTINCT {primary_key})"})
        )
        report = report.join(counts, TRAFFIC_SOURCE, "left")
    conversion_rate = named_columns(
        conversion_rate_pct=rounded_percent("orders", "sessions")
    )
    return report.fillna(0).select("*", *conversion_rate)
