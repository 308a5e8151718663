"""Restate the star schema under revised business rules and report the impact."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import require_separate_paths
from footfall.functions.columns import named_columns
from footfall.functions.labels import page_type, traffic_source
from footfall.rules import DEFAULT_RULES, PageRule, Rules, SourceRule
from footfall.scratch import materialize, new_scratch_path, staged
from footfall.sources.layer import COMPACT_CODEC, Layer
from footfall.sources.tables import RawTables
from footfall.star.dimensions import build_date_dimension
from footfall.star.facts import TRAFFIC_SOURCE
from footfall.star.model import (
    DIM_DATE,
    FACT_PAGEVIEWS,
    FACT_SESSIONS,
    SESSION_TABLE,
    STAR_TABLES,
    Star,
)
from footfall.star.rollup import roll_up, get_pageview_metrics, with_session_metrics

# Add a newsletter channel, classify item pages as product pages and raise engagement thresholds.
REVISED_RULES = replace(
    DEFAULT_RULES,
    sources=(SourceRule("email", "newsletter"), *DEFAULT_RULES.sources),
    pages=(PageRule("product", "/item/", prefix=True), *DEFAULT_RULES.pages),
    engaged_from_pageviews=3,
    engaged_from_seconds=60,
)

_ORDER_METRIC_NAMES = ("orders", "converted", "revenue_usd", "profit_usd")
_RULE_INDEPENDENT_METRICS = (
    "pageviews",
    "landing_url",
    "session_seconds",
    *_ORDER_METRIC_NAMES,
)


def restate_under_rules(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    rules: Rules = REVISED_RULES,
    old_rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the star schema under the old rules, then the new ones, and summarize the changes.

    Each release contains the star schema, its session-level table and the rules used to build
    them, so an interrupted run never leaves mixed versions and reports on the target need no rules
    argument. Returns one row per pair of old and new traffic source, with counts of the sessions
    that are engaged, bounce and reach the first funnel step under each rule set.
    """
    raw_tables = RawTables(spark, raw)
    layer = Layer(
        spark, target or new_scratch_path(spark, "restated"), codec=COMPACT_CODEC
    )
    require_separate_paths(raw_tables.layer.uri, layer.uri)
    star = Star.from_raw(spark, raw_tables, old_rules)
    available_tables = {
        name: star.table(name) for name in STAR_TABLES if star.has(name)
    }
    layer.replace_all(available_tables | {FACT_PAGEVIEWS: star.numbered_pageviews()})

    relabelled_tables = _relabel_tables(layer, rules)
    old_star = Star(layer.read, old_rules)
    new_star = Star(layer.read, rules).with_tables(relabelled_tables)
    with staged(_roll_up_old_and_new(old_star, new_star)) as sessions:
        _publish_version(layer, sessions, "old", old_rules)
        layer.replace_all(relabelled_tables)
        _publish_version(layer, sessions, "new", rules)
        return materialize(
            _summarize_reclassifications(sessions, old_rules, rules), "moved"
        )


def _relabel_tables(layer: Layer, rules: Rules) -> dict[str, DataFrame]:
    """Recompute the rule-dependent tables. Page order is rule-independent, so no sort is needed."""
    sessions = layer.read(FACT_SESSIONS)
    pageviews = layer.read(FACT_PAGEVIEWS)
    return {
        FACT_SESSIONS: sessions.withColumn(
            TRAFFIC_SOURCE, F.expr(traffic_source(rules))
        ),
        FACT_PAGEVIEWS: pageviews.withColumn("page_type", F.expr(page_type(rules))),
        DIM_DATE: build_date_dimension(layer.spark, rules),
    }


def _get_restated_metric_names(rules: Rules) -> list[str]:
    return [*get_pageview_metrics(rules), *_ORDER_METRIC_NAMES]


def _get_column_aliases(version: str, rules: Rules) -> dict[str, str]:
    """Map each rule-dependent session column to its ``old_`` or ``new_`` prefixed alias."""
    rule_dependent_columns = (
        name
        for name in [TRAFFIC_SOURCE, *_get_restated_metric_names(rules)]
        if name not in _RULE_INDEPENDENT_METRICS
    )
    return {name: f"{version}_{name}" for name in rule_dependent_columns}


def _roll_up_old_and_new(old_star: Star, new_star: Star) -> DataFrame:
    """Compute old and new session metrics together, so sessions are shuffled only once."""
    sessions = roll_up(
        old_star, _get_restated_metric_names(old_star.rules)
    ).withColumnsRenamed(_get_column_aliases("old", old_star.rules))
    sessions = sessions.withColumn(
        TRAFFIC_SOURCE, F.expr(traffic_source(new_star.rules))
    )
    sessions = with_session_metrics(
        sessions, new_star, _get_restated_metric_names(new_star.rules)
    )
    return sessions.withColumnsRenamed(_get_column_aliases("new", new_star.rules))


def _publish_version(
    layer: Layer, sessions: DataFrame, version: str, rules: Rules
) -> None:
    """Write the old or new version of the session table and publish the layer with its rules."""
    aliases = _get_column_aliases(version, rules)
    columns = [
        *layer.read(FACT_SESSIONS).drop("http_referer").columns,
        *_get_restated_metric_names(rules),
    ]
    session_table = sessions.select(
        *named_columns(**{name: aliases.get(name, name) for name in columns})
    )
    layer.replace(SESSION_TABLE, session_table)
    layer.publish(rules=rules.to_json())


def _summarize_reclassifications(
    sessions: DataFrame, old_rules: Rules, rules: Rules
) -> DataFrame:
    old_columns = _get_classification_columns("old", old_rules)
    new_columns = _get_classification_columns("new", rules)
    count_exprs = {
        name: f"count_if({name})"
        for pair in zip(old_columns, new_columns)
        for name in pair
    }
    by_source_pair = sessions.groupBy(
        named_columns(
            old_source=f"old_{TRAFFIC_SOURCE}", new_source=f"new_{TRAFFIC_SOURCE}"
        )
    )
    return by_source_pair.agg(
        *named_columns(sessions="count(*)", orders="sum(orders)", **count_exprs)
    )


def _get_classification_columns(version: str, rules: Rules) -> list[str]:
    metrics = ("engaged", "bounced", f"reached_{rules.funnel_columns[0]}")
    return [f"{version}_{metric}" for metric in metrics]
