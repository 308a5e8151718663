"""Streaming views of visitor activity."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import case_when, literal, sql_literals, named_columns
from footfall.functions.times import truncate_to_hour, minute_index, time_sort_key
from footfall.operators.frames import union_all
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.layer import Layer
from footfall.sources.schemas import ORDERS, PAGEVIEWS
from footfall.star.facts import (
    SESSION_ID,
    PAGEVIEW_ID,
    PAGEVIEW_ORDER,
    build_pageview_facts,
)
from footfall.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    ReadTable,
    run_raw_table_stream,
)
from footfall.streaming.state import upsert_totals, insert_new_records, first_sightings

HOURLY_TRAFFIC = "hourly_traffic"
SESSION_PROGRESS = "session_progress"
ABANDONED_CARTS = "abandoned_carts"

# Streaming state tables.
SEEN_VIEWS = "seen_views"
SEEN_IDS = "seen_ids"
CART_ACTIVITY = "cart_activity"


def stream_hourly_traffic(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain pageview and exact session counts by hour and page type, including late data.

    Each pageview contributes two ids, its own and its session's. An id is counted the first time it
    appears in an hour and page type, so counts are updated without rescanning earlier pageviews.
    Seen ids are keyed by hour, so a batch reads only the state for its own hours, however old its
    sessions are.
    """
    group_key = ["hour_start", "page_type"]

    def read_ids(read_table: ReadTable) -> DataFrame:
        return (
            build_pageview_facts(read_table(PAGEVIEWS), rules)
            .filter("pageview_created_at IS NOT NULL")
            .selectExpr(
                f"{minute_index(truncate_to_hour('pageview_created_at'))} DIV 60 AS hour_number",
                f"stack(2, {PAGEVIEW_ID}, true, {SESSION_ID}, false) AS (id, is_view)",
                f"{truncate_to_hour('pageview_created_at')} AS hour_start",
                "page_type",
            )
            .filter("id IS NOT NULL")
        )

    aggregates = {"pageviews": "sum(pageviews)", "sessions": "sum(sessions)"}

    def count_new_ids(layer: Layer, batch_df: DataFrame) -> None:
        new_ids = insert_new_records(layer, SEEN_IDS, batch_df, batch_df.columns)
        increments = new_ids.select(
            *group_key,
            *named_columns(pageviews="int(is_view)", sessions="int(NOT is_view)"),
        )
        upsert_totals(layer, HOURLY_TRAFFIC, increments, group_key, aggregates)

    return run_raw_table_stream(spark, raw, read_ids, count_new_ids, target, pace).read(
        HOURLY_TRAFFIC
    )


def stream_session_progress(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain each session's view count, first and last view times, landing and furthest page.

    The furthest page follows funnel order. The stored row also keeps the first pageview's sort key,
    so a late-arriving earlier pageview can replace it.
    """
    pages = [*rules.funnel_pages, rules.confirmation_page]
    depth_cases = (
        (f"page_type = {literal(page)}", depth) for depth, page in enumerate(pages, 1)
    )
    pageview_columns = {
        "pageviews": "1L",
        "first_view": time_sort_key(*PAGEVIEW_ORDER, "pageview_url"),
        "last_view_at": "pageview_created_at",
        "depth": case_when(depth_cases, 0),
    }
    aggregates = {
        "pageviews": "sum(pageviews)",
        "first_view_at": "min(first_view).pageview_created_at",
        "last_view_at": "max(last_view_at)",
        "landing_url": "min(first_view).pageview_url",
        "furthest_page": f"array({sql_literals(['entry', *pages])})[max(depth)]",
        "first_view": "min(first_view)",
        "depth": "max(depth)",
    }

    def update_progress(layer: Layer, batch_df: DataFrame) -> None:
        with first_sightings(
            layer, SEEN_VIEWS, batch_df, [PAGEVIEW_ID]
        ) as new_pageviews:
            increments = build_pageview_facts(new_pageviews, rules).select(
                SESSION_ID, *named_columns(**pageview_columns)
            )
            upsert_totals(layer, SESSION_PROGRESS, increments, [SESSION_ID], aggregates)

    def read_pageviews(read_table: ReadTable) -> DataFrame:
        return read_table(PAGEVIEWS).filter(f"{SESSION_ID} IS NOT NULL")

    layer = run_raw_table_stream(
        spark, raw, read_pageviews, update_progress, target, pace
    )
    return layer.read(SESSION_PROGRESS).drop("first_view", "depth")


def stream_abandoned_carts(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain the sessions with a cart view and no order, removing each when its order arrives."""
    is_cart = f"page_type = {literal(rules.cart_page)}"

    def read_events(read_table: ReadTable) -> DataFrame:
        pageviews = (
            build_pageview_facts(read_table(PAGEVIEWS), rules)
            .filter(f"{is_cart} OR page_type = {literal(rules.billing_page)}")
            .selectExpr(
                PAGEVIEW_ID, SESSION_ID, "pageview_created_at", f"{is_cart} AS is_cart"
            )
        )
        orders = read_table(ORDERS).select(SESSION_ID)
        return union_all([pageviews, orders], fill_missing=True).filter(
            f"{SESSION_ID} IS NOT NULL"
        )

    return run_raw_table_stream(
        spark, raw, read_events, _update_abandoned_carts, target, pace
    ).read(ABANDONED_CARTS)


def _update_abandoned_carts(layer: Layer, events: DataFrame) -> None:
    new_pageviews = insert_new_records(
        layer, SEEN_VIEWS, events.filter(f"{PAGEVIEW_ID} IS NOT NULL"), [PAGEVIEW_ID]
    )
    orders = events.filter(f"{PAGEVIEW_ID} IS NULL")
    increments = new_pageviews.unionByName(orders).selectExpr(
        SESSION_ID,
        "int(is_cart IS TRUE) AS cart_views",
        "if(is_cart, pageview_created_at, NULL) AS last_cart_at",
        "is_cart IS FALSE AS reached_billing",
        f"{PAGEVIEW_ID} IS NULL AS ordered",
    )
    aggregates = {
        "cart_views": "sum(cart_views)",
        "last_cart_at": "max(last_cart_at)",
        "reached_billing": "any(reached_billing)",
        "ordered": "any(ordered)",
    }
    carts = upsert_totals(
        layer, CART_ACTIVITY, increments, [SESSION_ID], aggregates
    ).filter("cart_views > 0")
    layer.declare(ABANDONED_CARTS, carts.drop("ordered").schema)
    layer.upsert(ABANDONED_CARTS, carts, [SESSION_ID], remove="ordered")
