"""Erasure of users past the retention cutoff from the raw and fact tables."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import require_equal
from footfall.functions.columns import literal, named_columns
from footfall.operators.frames import create_local_df, union_all
from footfall.operators.skew import salted_join
from footfall.plans.build import DAY_PARTITION_COLUMNS
from footfall.scratch import Materializer, new_scratch_path, stages
from footfall.session import run_concurrently
from footfall.sources.layer import Layer
from footfall.sources.schemas import (
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    REFUNDS,
    SESSIONS,
    RawTable,
)
from footfall.sources.tables import RawTables
from footfall.star.model import RAW_SOURCE_BY_TABLE, Star, read_rules

log = logging.getLogger(__name__)

USER_ID = "user_id"

# A row is erased if any of these foreign keys references an erased id. Parent tables come first.
OWNERSHIP_KEYS = {
    SESSIONS: (USER_ID,),
    PAGEVIEWS: (SESSIONS.key,),
    ORDERS: (SESSIONS.key, USER_ID),
    ITEMS: (ORDERS.key,),
    REFUNDS: (ORDERS.key, ITEMS.key),
}

_FACT_BY_RAW_TABLE = {
    table: name
    for name, table in RAW_SOURCE_BY_TABLE.items()
    if table in OWNERSHIP_KEYS
}
_REPORT_SCHEMA = "table_name string, rows_before long, rows_erased long, rows_after long, ids_erased long"


def erase_expired_users(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    cutoff: date = date(2013, 5, 1),
    partition_by_day: bool = False,
) -> DataFrame:
    """Cascade-delete users last seen before ``cutoff`` and return erasure counts per table.

    Operates on ``<target>/raw`` and ``<target>/star``, the layout used by ``refresh_warehouse``. A
    new target is initialized with the five tables at ``raw`` and their fact tables; erased rows are
    never written to it. ``raw`` is not modified. Users without a dated session never expire, and
    null ids never match. See ``build_star`` for ``partition_by_day``.

    The ids to erase are always derived from the raw tables, which are published last and
    atomically. This avoids orphaned rows and lets a rerun complete an interrupted erasure.

    Files from earlier runs are not deleted. If the target has any, erased rows remain in storage
    until the directories listed by ``superseded_folders`` are removed.
    """
    target = target or new_scratch_path(spark, "retained")
    if Layer(spark, target).release:
        raise ValueError(
            f"{target} is one layer; name the folder that holds raw and star"
        )
    raw_layer = Layer(spark, f"{target}/raw")
    star_layer = Layer(spark, f"{target}/star")
    source_tables = RawTables(spark, raw_layer.uri if raw_layer.release else raw)
    rules = read_rules(star_layer)

    with stages() as materialize:
        erased_ids = _find_ids_to_erase(source_tables, cutoff, materialize)
        unchanged_tables = (
            {*raw_layer.tables, *star_layer.tables}
            if erased_ids[USER_ID].isEmpty()
            else set()
        )

        def get_retained_facts(table: RawTable, fact_name: str) -> DataFrame:
            if fact_name in star_layer.tables:
                return _drop_erased_rows(star_layer.read(fact_name), table, erased_ids)
            star = Star.from_raw(spark, {table: raw_layer.read(table.name)}, rules)
            return (
                star.numbered_pageviews()
                if table == PAGEVIEWS
                else star.table(fact_name)
            )

        def erase_from_table(table: RawTable) -> tuple:
            fact_name = _FACT_BY_RAW_TABLE[table]
            if table.name not in unchanged_tables:
                raw_layer.replace(
                    table.name,
                    _drop_erased_rows(source_tables[table], table, erased_ids),
                )
            if fact_name not in unchanged_tables:
                partition_columns = (
                    DAY_PARTITION_COLUMNS.get(fact_name, ()) if partition_by_day else ()
                )
                star_layer.replace(
                    fact_name, get_retained_facts(table, fact_name), partition_columns
                )
            rows_before = source_tables[table].count()
            rows_after = raw_layer.read(table.name).count()
            require_equal(
                f"Rows of {fact_name}", star_layer.read(fact_name).count(), rows_after
            )
            return (
                table.name,
                rows_before,
                rows_before - rows_after,
                rows_after,
                erased_ids[table.key].count(),
            )

        report = run_concurrently(spark, erase_from_table, OWNERSHIP_KEYS)
    star_layer.publish(rules=rules.to_json())
    raw_layer.publish(erased_before=cutoff.isoformat())
    if superseded_count := len(
        raw_layer.unused_folders() + star_layer.unused_folders()
    ):
        log.warning(
            "%d superseded folders under %s may still hold erased rows",
            superseded_count,
            target,
        )
    return create_local_df(spark, report, _REPORT_SCHEMA)


def superseded_folders(spark: SparkSession, warehouse: str) -> DataFrame:
    """List directories in a warehouse's raw and star layers that no current table references."""
    layers = (
        Layer(spark, f"{warehouse}/{layer_name}") for layer_name in ("raw", "star")
    )
    folders = ([folder] for layer in layers for folder in layer.unused_folders())
    return create_local_df(spark, folders, "folder string")


def _find_ids_to_erase(
    raw: RawTables, cutoff: date, materialize: Materializer
) -> dict[str, DataFrame]:
    """Return the distinct ids of expired users and their dependent rows, keyed by id column."""
    last_seen_agg = named_columns(last_day="max(date(created_at))")
    users_df = (
        raw[SESSIONS]
        .filter(f"{USER_ID} IS NOT NULL")
        .groupBy(USER_ID)
        .agg(*last_seen_agg)
    )
    erased_ids = {
        USER_ID: materialize(
            users_df.filter(f"last_day < {literal(cutoff)}").select(USER_ID)
        )
    }
    for table, foreign_keys in OWNERSHIP_KEYS.items():
        dependent_dfs = (
            salted_join(
                raw[table].select(table.key, foreign_key),
                erased_ids[foreign_key],
                foreign_key,
                "left_semi",
            )
            for foreign_key in foreign_keys
        )
        ids_df = union_all(df.select(table.key) for df in dependent_dfs)
        erased_ids[table.key] = materialize(ids_df.dropna().distinct())
    return erased_ids


def _drop_erased_rows(
    df: DataFrame, table: RawTable, erased_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Drop rows that reference an erased id from a raw table or its fact table.

    A session loses either all of its pageviews or none, so the remaining page order stays valid.
    """
    retained_df = df
    for foreign_key in OWNERSHIP_KEYS[table]:
        retained_df = salted_join(
            retained_df,
            erased_ids[foreign_key],
            foreign_key,
            "left_anti",
            sample_from=df,
        )
    return retained_df.select(df.columns)
