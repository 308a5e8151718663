"""Incremental refresh of raw tables, star schema and daily summary from uploads, in one release."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import require_separate_paths
from footfall.operators.changes import apply_changes_nearby
from footfall.operators.frames import union_all, deduplicate_stored_table
from footfall.operators.lookups import (
    build_id_range_filter,
    anti_join_batch,
    get_new_records,
)
from footfall.operators.skew import salted_join
from footfall.plans.merges import IGNORED_LINES, renumbered
from footfall.rules import Rules
from footfall.scratch import Materializer, new_scratch_path, stages
from footfall.session import run_concurrently
from footfall.sources.csv_lines import get_invalid_lines, latest_rows, parsed_uploads
from footfall.sources.layer import COMPACT_CODEC, Layer
from footfall.sources.schemas import RAW_TABLES, RawTable
from footfall.sources.tables import RawTables, read_landing
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE
from footfall.star.model import (
    FACT_ITEMS,
    FACT_ORDERS,
    FACT_PAGEVIEWS,
    FACT_REFUNDS,
    FACT_SESSIONS,
    RAW_SOURCE_BY_TABLE,
    STAR_TABLES,
    Star,
    read_rules,
)
from footfall.star.semantic import query_measures

DAILY_SALES = "daily_sales"
REFRESHED_DAYS = "refreshed_days"

_SUMMARY_KEY = ("session_date", TRAFFIC_SOURCE, "device_type")
_SUMMARY_MEASURES = (
    "sessions",
    "bounced_sessions",
    "pageviews",
    "orders",
    "order_items",
    "revenue_usd",
    "refunds_usd",
)


class _TableChanges(NamedTuple):
    """The old and new versions of the star table rows changed by a refresh."""

    old: DataFrame
    new: DataFrame

    def values(self, *columns: str) -> DataFrame:
        """Return the union of the given columns from the old and new rows."""
        return self.old.select(*columns).union(self.new.select(*columns))


def refresh_incremental(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    landing: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Apply uploads to the raw tables, star schema and daily summary, and return the summary.

    A new target is initialized from the deduplicated rows at ``raw`` and retains its ``rules``.
    Uploads are read from ``landing``, which defaults to ``raw``. The latest valid line for each id
    replaces the whole row, unless a later upload has already been applied to it. Invalid lines and
    lines without an id are saved to ``ignored_lines``.

    Only changed rows are written, and only the affected days are reaggregated; those days are
    listed in ``refreshed_days``. A row with a late-arriving session or order is counted once that
    parent is loaded. All tables are published atomically.
    """
    raw_tables = RawTables(spark, raw)
    layer = Layer(
        spark, target or new_scratch_path(spark, "warehouse"), codec=COMPACT_CODEC
    )
    require_separate_paths(raw_tables.layer.uri, layer.uri)
    if DAILY_SALES not in layer.tables:
        _run_initial_load(layer, raw_tables, rules or read_rules(layer))
    elif rules and rules != read_rules(layer):
        raise ValueError(
            "The stored tables were made by other rules; start a new target"
        )

    lines_df = read_landing(spark, landing or raw)
    with parsed_uploads(
        lines_df, require_key=True
    ) as parsed_df, stages() as materialize:
        _append_ignored_lines(layer, get_invalid_lines(parsed_df))
        changes = run_concurrently(
            spark,
            lambda name: _upsert_uploads(layer, name, parsed_df, materialize),
            RAW_SOURCE_BY_TABLE,
        )
        layer.replace(
            REFRESHED_DAYS,
            _find_affected_days(
                layer, dict(zip(RAW_SOURCE_BY_TABLE, changes)), materialize
            ),
        )
        days_df = layer.read(REFRESHED_DAYS)
        if not days_df.isEmpty():
            unchanged_df = anti_join_batch(
                layer.read(DAILY_SALES), days_df, ["session_date"]
            )
            refreshed_df = _build_daily_summary(
                _filter_star_by_days(layer, days_df, materialize)
            )
            layer.replace(DAILY_SALES, unchanged_df.unionByName(refreshed_df))
    layer.publish()
    return layer.read(DAILY_SALES)


def _run_initial_load(layer: Layer, raw: RawTables, rules: Rules) -> None:
    """Build and publish the deduplicated raw tables, star schema and daily summary."""

    def load_table(table: RawTable) -> None:
        with stages() as materialize:
            deduplicated_df = deduplicate_stored_table(raw[table], materialize)
            # Sort each file by key so that lookups of recent ids skip most row groups.
            layer.replace(table.name, deduplicated_df.sortWithinPartitions(table.key))

    run_concurrently(layer.spark, load_table, RAW_TABLES)
    star = Star.from_raw(
        layer.spark, {t: layer.read(t.name) for t in RAW_TABLES}, rules
    )
    tables = {name: star.table(name) for name in STAR_TABLES}
    layer.replace_all(tables | {FACT_PAGEVIEWS: star.numbered_pageviews()})
    layer.replace(
        DAILY_SALES, _build_daily_summary(Star(layer.read, rules, distinct_views=True))
    )
    layer.publish(rules=rules.to_json())


def _build_daily_summary(star: Star) -> DataFrame:
    return query_measures(star, _SUMMARY_MEASURES, _SUMMARY_KEY)


def _append_ignored_lines(layer: Layer, ignored_df: DataFrame) -> None:
    """Append ignored lines that were not recorded by an earlier refresh."""
    layer.declare(IGNORED_LINES, ignored_df.schema)
    line_key = ["upload_id", "file_name", "line_no"]
    layer.append(
        IGNORED_LINES, get_new_records(ignored_df, layer.read(IGNORED_LINES), line_key)
    )


def _upsert_uploads(
    layer: Layer, name: str, parsed_df: DataFrame, materialize: Materializer
) -> _TableChanges:
    """Upsert changed rows into a star table and its raw source table, and return the changes."""
    table = RAW_SOURCE_BY_TABLE[name]
    rules = read_rules(layer)
    uploaded_df = _get_unapplied_rows(layer, table, parsed_df, materialize)
    existing_df = materialize(layer.look_up(table.name, uploaded_df, [table.key]))
    new_df = layer.upsert(
        table.name,
        anti_join_batch(uploaded_df, existing_df, table.columns),
        [table.key],
    )
    old_df = existing_df.join(new_df, table.key, "left_semi")
    changes = _TableChanges(
        *(
            Star.from_raw(layer.spark, {table: df}, rules).table(name)
            for df in (old_df, new_df)
        )
    )
    if name == FACT_PAGEVIEWS:
        with renumbered(layer, changes.new, changes.old) as renumbered_df:
            changed_df = renumbered_df.filter("NOT page_order <=> previous_page_order")
            layer.upsert(name, changed_df.drop("previous_page_order"), [table.key])
    else:
        layer.upsert(name, changes.new, [table.key])
    return changes


def _get_unapplied_rows(
    layer: Layer, table: RawTable, parsed_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each id's latest row if it is newer than the last applied line, and mark it applied."""
    tracking_table = f"{table.name}_lines"
    line_version = "struct(upload_id, line_id)"
    latest_df = materialize(latest_rows(parsed_df, table, "upload_id", "line_id"))
    if tracking_table in layer.tables:
        applied_df = layer.look_up(tracking_table, latest_df, [table.key]).selectExpr(
            table.key, f"{line_version} AS applied"
        )
        latest_df = latest_df.join(applied_df, table.key, "left")
        latest_df = materialize(
            latest_df.filter(f"applied IS NULL OR {line_version} > applied")
        )
    layer.upsert(
        tracking_table, latest_df.select(table.key, "upload_id", "line_id"), [table.key]
    )
    return latest_df.select(table.columns)


def _find_affected_days(
    layer: Layer, changes: dict[str, _TableChanges], materialize: Materializer
) -> DataFrame:
    """Return the session dates associated with the old or new version of any changed row."""
    date_columns = ("session_date", "session_date_key")
    order_ids_df = union_all(
        changes[name].values("order_id") for name in (FACT_ITEMS, FACT_REFUNDS)
    )
    orders_df = layer.look_up(
        FACT_ORDERS, materialize(order_ids_df.distinct()), ["order_id"]
    )
    session_ids = [
        changes[name].values(SESSION_ID) for name in (FACT_PAGEVIEWS, FACT_ORDERS)
    ]
    session_ids = materialize(
        union_all([orders_df.select(SESSION_ID), *session_ids]).distinct()
    )
    days_df = layer.look_up(FACT_SESSIONS, session_ids, [SESSION_ID]).select(
        *date_columns
    )
    return days_df.union(changes[FACT_SESSIONS].values(*date_columns)).distinct()


def _filter_star_by_days(
    layer: Layer, days_df: DataFrame, materialize: Materializer
) -> Star:
    """Filter sessions to the given days and prune the other facts to the matching id ranges."""
    star = Star(layer.read, read_rules(layer))
    day_expr = "coalesce(session_date_key, 0) AS day"
    candidates_df = star.sessions.filter(
        build_id_range_filter(days_df, "session_date_key")
    )
    candidates_df = candidates_df.selectExpr(SESSION_ID, *_SUMMARY_KEY, day_expr)
    sessions_df = salted_join(
        candidates_df, days_df.selectExpr(day_expr), "day", "left_semi"
    )
    sessions_df = materialize(sessions_df.select(SESSION_ID, *_SUMMARY_KEY))
    session_filter = build_id_range_filter(sessions_df, SESSION_ID)
    order_filter = build_id_range_filter(star.orders.filter(session_filter), "order_id")
    tables = {
        FACT_SESSIONS: sessions_df,
        FACT_PAGEVIEWS: layer.read(FACT_PAGEVIEWS, apply=apply_changes_nearby).filter(
            session_filter
        ),
        FACT_ORDERS: star.orders.filter(session_filter),
        FACT_ITEMS: star.items.filter(order_filter),
        FACT_REFUNDS: star.refunds.filter(order_filter),
    }
    return Star(star.with_tables(tables).table, star.rules, distinct_views=True)
