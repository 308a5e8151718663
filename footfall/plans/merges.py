"""Incremental merges that write only changed data instead of rebuilding a table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.functions.numbers import sum_money
from footfall.functions.times import month_start, time_sort_key
from footfall.operators.frames import union_all, deduplicate_by_key
from footfall.operators.lookups import (
    build_id_range_filter,
    anti_join_batch,
    get_new_records,
)
from footfall.operators.skew import salted_join
from footfall.rules import Rules
from footfall.scratch import new_scratch_path, staged
from footfall.sources.csv_lines import get_invalid_lines, latest_rows, parse_lines
from footfall.sources.layer import Layer
from footfall.sources.schemas import ORDERS, PAGEVIEWS, SESSIONS, RawTable
from footfall.sources.tables import RawTables, read_landing
from footfall.star.facts import (
    SESSION_ID,
    PAGEVIEW_ID,
    PAGEVIEW_ORDER,
    number_pageviews,
    build_order_facts,
    build_pageview_facts,
)
from footfall.star.model import FACT_ORDERS, FACT_PAGEVIEWS, read_rules

IGNORED_LINES = "ignored_lines"
UPLOADED_ROWS = "uploaded_rows"

_ORDER_MONTH = "coalesce(string(order_date_key DIV 100), 'undated')"

# Uniquely identifies a pageview fact row, even among the duplicates that a full build retains.
_PAGE_ORDER_KEY = (SESSION_ID, "page_order")
_PAGEVIEW_SORT_KEY = time_sort_key(*PAGEVIEW_ORDER, SESSION_ID)
_PREVIOUS_PAGE_ORDER = "page_order AS previous_page_order"


def upsert_sessions(
    spark: SparkSession, raw: str, target: str | None = None, landing: str | None = None
) -> DataFrame:
    """Upsert uploaded sessions and return all sessions with their ``merge_result``.

    A new target is initialized from the deduplicated sessions at ``raw``. Uploads are read from
    ``landing``, which defaults to ``raw``. The latest valid line for each id replaces the whole
    row. Only changed rows are written, so the merge is idempotent.
    """
    layer = Layer(spark, target or new_scratch_path(spark, "sessions"))
    tables = _prepare_uploads(read_landing(spark, landing or raw), SESSIONS)
    if SESSIONS.name not in layer.tables:
        tables[SESSIONS.name] = deduplicate_by_key(RawTables(spark, raw)[SESSIONS])
    layer.replace_all(tables)

    existing_df = layer.read(SESSIONS.name)
    uploaded_df = layer.read(UPLOADED_ROWS)
    row_struct = f"struct({', '.join(SESSIONS.columns)})"
    replaced_df = deduplicate_by_key(_get_replaced_rows(existing_df, uploaded_df))
    changes_df = (
        uploaded_df.join(
            replaced_df.selectExpr(SESSION_ID, f"{row_struct} AS stored"),
            SESSION_ID,
            "left",
        )
        .filter(f"NOT stored <=> {row_struct}")
        .selectExpr(
            *SESSIONS.columns,
            "if(stored IS NULL, 'inserted', 'updated') AS merge_result",
        )
    )
    changes_df = layer.upsert(SESSIONS.name, changes_df, [SESSION_ID])
    layer.publish()
    unchanged_df = existing_df.join(changes_df, SESSION_ID, "left_anti")
    return unchanged_df.selectExpr("*", "'unchanged' AS merge_result").unionByName(
        changes_df
    )


def restate_order_months(
    spark: SparkSession, raw: str, target: str | None = None, landing: str | None = None
) -> DataFrame:
    """Merge uploaded orders into the month-partitioned order fact table and return monthly totals.

    A new target is initialized from the deduplicated orders at ``raw``. Uploads are read from
    ``landing``, which defaults to ``raw``. The latest valid line for each id replaces the whole
    order. Only partitions containing the old or new version of an uploaded order are rewritten.
    """
    layer = Layer(spark, target or new_scratch_path(spark, "orders"))
    layer.replace_all(_prepare_uploads(read_landing(spark, landing or raw), ORDERS))
    if FACT_ORDERS not in layer.tables:
        history_df = build_order_facts(RawTables(spark, raw)[ORDERS])
        layer.replace_parts(FACT_ORDERS, deduplicate_by_key(history_df), _ORDER_MONTH)
    elif not layer.is_in_parts(FACT_ORDERS):
        # A fact table from a full build is partitioned by month once, on its first restatement.
        layer.replace_parts(
            FACT_ORDERS, deduplicate_by_key(layer.read(FACT_ORDERS)), _ORDER_MONTH
        )

    uploaded_df = build_order_facts(layer.read(UPLOADED_ROWS))
    replaced_df = _get_replaced_rows(layer.read(FACT_ORDERS), uploaded_df)
    affected_months_df = (
        replaced_df.unionByName(uploaded_df).selectExpr(_ORDER_MONTH).distinct()
    )
    if months := [month for (month,) in affected_months_df.collect()]:
        unchanged_df = layer.read_parts(FACT_ORDERS, months).join(
            uploaded_df, ORDERS.key, "left_anti"
        )
        layer.replace_parts(
            FACT_ORDERS, unchanged_df.unionByName(uploaded_df), _ORDER_MONTH, months
        )
    layer.publish()

    aggregates = named_columns(
        orders="count(*)",
        uploaded_orders="count(is_uploaded)",
        revenue_usd=sum_money("order_revenue_usd"),
        profit_usd=sum_money("order_profit_usd"),
    )
    return (
        layer.read(FACT_ORDERS)
        .join(
            uploaded_df.selectExpr(ORDERS.key, "true AS is_uploaded"),
            ORDERS.key,
            "left",
        )
        .groupBy(named_columns(month_start=month_start("order_created_at")))
        .agg(*aggregates)
    )


def add_pageviews(
    spark: SparkSession, raw: str, target: str | None = None, rules: Rules | None = None
) -> DataFrame:
    """Merge the pageviews at ``raw`` into the pageview fact table and return the updated table."""
    batch_df = RawTables(spark, raw)[PAGEVIEWS]
    return merge_pageviews(
        batch_df, target or new_scratch_path(spark, "pageviews"), rules
    )


def merge_pageviews(
    batch_df: DataFrame, target: str, rules: Rules | None = None
) -> DataFrame:
    """Merge raw pageviews into the fact table at ``target``, matching the result of a rebuild.

    A late-arriving pageview shifts the subsequent ones in its session, so each session is
    renumbered from its earliest new pageview; appending to a session shifts nothing. Each pageview
    is inserted once, and those already in the table are skipped. ``rules`` defaults to the rules
    stored with the table. Returns the fact table with ``previous_page_order``, which is null for
    new pageviews.
    """
    layer = Layer(batch_df.sparkSession, target)
    rules = rules or read_rules(layer)
    batch_df = batch_df.filter(f"{PAGEVIEW_ID} IS NOT NULL")
    if FACT_PAGEVIEWS not in layer.tables:
        pageviews_df = build_pageview_facts(batch_df.distinct(), rules)
        layer.replace(
            FACT_PAGEVIEWS,
            number_pageviews(pageviews_df, build_pageview_facts(batch_df, rules)),
        )
        layer.publish(rules=rules.to_json())
        return layer.read(FACT_PAGEVIEWS).selectExpr(
            "*", "bigint(NULL) AS previous_page_order"
        )

    existing_df = layer.read(FACT_PAGEVIEWS).selectExpr("*", _PREVIOUS_PAGE_ORDER)
    matched_df = layer.look_up(FACT_PAGEVIEWS, batch_df, [PAGEVIEW_ID])
    new_pageviews_df = build_pageview_facts(
        get_new_records(batch_df, matched_df, [PAGEVIEW_ID]), rules
    )
    with staged(new_pageviews_df) as staged_df, renumbered(
        layer, staged_df
    ) as renumbered_df:
        changes_df = layer.upsert(FACT_PAGEVIEWS, renumbered_df, _PAGE_ORDER_KEY)
    layer.publish()
    return anti_join_batch(existing_df, changes_df, _PAGE_ORDER_KEY).unionByName(
        changes_df
    )


@contextmanager
def renumbered(
    layer: Layer, new: DataFrame, gone: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield new pageview facts and the existing rows they shift, numbered as in a full rebuild.

    ``gone`` holds existing pageviews being removed or replaced. Each session is renumbered only
    from its first insertion or removal. Existing rows include their ``previous_page_order``.
    """
    changes_df = new if gone is None else new.unionByName(gone.select(new.columns))
    candidates_df = layer.read(FACT_PAGEVIEWS).filter(
        build_id_range_filter(changes_df, SESSION_ID)
    )
    first_changes_df = changes_df.groupBy(SESSION_ID).agg(
        *named_columns(first_change=f"min({_PAGEVIEW_SORT_KEY})")
    )
    affected_df = _join_by_session(candidates_df, first_changes_df, "inner")
    earlier_by_session = affected_df.filter(
        f"{_PAGEVIEW_SORT_KEY} < first_change"
    ).groupBy(SESSION_ID)
    later_df = affected_df.filter(f"{_PAGEVIEW_SORT_KEY} > first_change").selectExpr(
        *new.columns, _PREVIOUS_PAGE_ORDER
    )
    if gone is not None:
        later_df = later_df.join(gone.select(PAGEVIEW_ID), PAGEVIEW_ID, "left_anti")
    with staged(union_all([later_df, new], fill_missing=True)) as to_renumber_df:
        offsets_df = earlier_by_session.agg(*named_columns(unmoved="max(page_order)"))
        yield (
            _join_by_session(
                number_pageviews(to_renumber_df),
                offsets_df,
                "left",
                sample_from=to_renumber_df,
            )
            .withColumn("page_order", F.expr("page_order + coalesce(unmoved, 0)"))
            .withColumn("is_first_pageview", F.expr("int(page_order = 1)"))
            .drop("unmoved")
        )


def _prepare_uploads(lines_df: DataFrame, table: RawTable) -> dict[str, DataFrame]:
    """Return the latest valid row per key, and the lines that are invalid or missing a key."""
    parsed_df = parse_lines(lines_df, table, require_key=True)
    return {
        UPLOADED_ROWS: latest_rows(parsed_df, table),
        IGNORED_LINES: get_invalid_lines(parsed_df),
    }


def _get_replaced_rows(existing_df: DataFrame, uploaded_df: DataFrame) -> DataFrame:
    """Return existing rows with an uploaded key. Spark broadcasts small uploads to avoid a shuffle."""
    return existing_df.join(uploaded_df, existing_df.columns[0], "left_semi")


def _join_by_session(
    pageviews_df: DataFrame,
    per_session_df: DataFrame,
    how: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe ``salted_join`` on session id, treating all null ids as one session."""
    key_expr = f"coalesce(string({SESSION_ID}), '') AS session_key"
    pageviews_df, per_session_df, sample_from = (
        df.selectExpr("*", key_expr)
        for df in (pageviews_df, per_session_df, sample_from or pageviews_df)
    )
    joined_df = salted_join(
        pageviews_df, per_session_df.drop(SESSION_ID), "session_key", how, sample_from
    )
    return joined_df.drop("session_key")
