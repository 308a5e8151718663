"""Streaming views of orders and revenue."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import named_columns
from footfall.functions.numbers import cast_money, sum_money
from footfall.functions.times import seconds_between
from footfall.operators.frames import union_all
from footfall.operators.skew import salted_join
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.layer import Layer
from footfall.sources.schemas import ORDERS, REFUNDS, SESSIONS
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE, build_session_facts
from footfall.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    ReadTable,
    run_raw_table_stream,
)
from footfall.streaming.state import upsert_totals, insert_new_records

DAILY_NET_REVENUE = "daily_net_revenue"
CREDITED_ORDERS = "credited_orders"

# Streaming state tables.
SEEN_BOOKINGS = "seen_bookings"
SEEN_SESSIONS = "seen_sessions"
PENDING_ORDERS = "waiting_orders"

_ORDER_COLUMNS = ["order_id", SESSION_ID, "ordered_at", "order_revenue_usd"]
_SESSION_COLUMNS = [SESSION_ID, "created_at", TRAFFIC_SOURCE]


def stream_daily_net_revenue(
    spark: SparkSession, raw: str, target: str | None = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain daily order, refund and net revenue totals, using each record's own booking date."""
    booking_sources = (
        (ORDERS, "true", "price_usd"),
        (REFUNDS, "false", "refund_amount_usd"),
    )

    def read_bookings(read_table: ReadTable) -> DataFrame:
        return union_all(
            read_table(table).select(
                named_columns(
                    id=table.key,
                    is_order=is_order,
                    booking_date="date(created_at)",
                    usd=amount_column,
                )
            )
            for table, is_order, amount_column in booking_sources
        )

    return run_raw_table_stream(
        spark, raw, read_bookings, _update_daily_net_revenue, target, pace
    ).read(DAILY_NET_REVENUE)


def stream_session_orders(
    spark: SparkSession,
    raw: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Attribute each order to its session's date and traffic source, regardless of arrival order.

    A stream-stream join needs a watermark to emit an order before its session arrives, and a
    watermark would drop late sessions. Instead, an early order is stored unattributed, tracked in
    a pending table, and updated by the batch that contains its session.
    """

    def read_events(read_table: ReadTable) -> DataFrame:
        sessions = build_session_facts(read_table(SESSIONS), rules).select(
            _SESSION_COLUMNS
        )
        orders = read_table(ORDERS).selectExpr(
            "order_id",
            SESSION_ID,
            "created_at AS ordered_at",
            "price_usd AS order_revenue_usd",
        )
        return union_all([orders, sessions], fill_missing=True)

    return run_raw_table_stream(
        spark, raw, read_events, _attribute_orders, target, pace
    ).read(CREDITED_ORDERS)


def _update_daily_net_revenue(layer: Layer, bookings: DataFrame) -> None:
    increments = insert_new_records(
        layer, SEEN_BOOKINGS, bookings, ["id", "is_order"]
    ).selectExpr(
        "booking_date",
        "int(is_order) AS orders",
        "int(NOT is_order) AS refunds",
        "if(is_order, usd, 0) AS revenue_usd",
        "if(is_order, 0, usd) AS refunds_usd",
    )
    revenue = sum_money("revenue_usd")
    refunds = sum_money("refunds_usd")
    aggregates = {
        "orders": "sum(orders)",
        "refunds": "sum(refunds)",
        "revenue_usd": revenue,
        "refunds_usd": refunds,
        "net_revenue_usd": cast_money(f"{revenue} - {refunds}"),
    }
    upsert_totals(layer, DAILY_NET_REVENUE, increments, ["booking_date"], aggregates)


def _attribute_orders(layer: Layer, events: DataFrame) -> None:
    batch_sessions = events.filter("order_id IS NULL").select(_SESSION_COLUMNS)
    new_sessions = insert_new_records(
        layer, SEEN_SESSIONS, batch_sessions, [SESSION_ID]
    )
    candidate_orders = events.filter("order_id IS NOT NULL").selectExpr(
        *_ORDER_COLUMNS, "false AS waited"
    )
    if PENDING_ORDERS in layer.tables:
        matched_pending = layer.look_up(PENDING_ORDERS, new_sessions, [SESSION_ID])
        candidate_orders = candidate_orders.unionByName(
            matched_pending.selectExpr(*_ORDER_COLUMNS, "true AS waited")
        )

    orders = candidate_orders.groupBy(_ORDER_COLUMNS).agg(
        *named_columns(waited="any(waited)")
    )
    sessions = layer.look_up(SEEN_SESSIONS, candidate_orders, [SESSION_ID])
    attributed_orders = salted_join(
        orders, sessions, SESSION_ID, sample_from=candidate_orders
    ).selectExpr(
        *_ORDER_COLUMNS,
        "date(created_at) AS session_date",
        TRAFFIC_SOURCE,
        f"{seconds_between('created_at', 'ordered_at')} AS seconds_to_order",
        "waited",
    )
    layer.declare(
        CREDITED_ORDERS, attributed_orders.drop("ordered_at", "waited").schema
    )
    attributed_orders = layer.upsert(CREDITED_ORDERS, attributed_orders, ["order_id"])

    # Add new unmatched orders to the pending table and remove pending orders that now match.
    has_session = f"({TRAFFIC_SOURCE} IS NOT NULL)"
    pending_changes = attributed_orders.filter(
        f"{has_session} = waited AND {SESSION_ID} IS NOT NULL"
    )
    layer.upsert(
        PENDING_ORDERS,
        pending_changes.select(*_ORDER_COLUMNS, "waited"),
        ["order_id"],
        remove="waited",
    )
