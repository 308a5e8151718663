"""Sales, profit and refund reports by product and by originating session."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.functions.numbers import sum_money, percent
from footfall.functions.times import month_start
from footfall.operators.frames import deduplicate_by_key
from footfall.operators.skew import salted_join
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE
from footfall.star.measures import HAS_DATE
from footfall.star.model import Star, StarSource, open_star
from footfall.star.rollup import sum_refunds_by
from footfall.star.semantic import query_measures

SESSION_CONTEXT_COLUMNS = [SESSION_ID, "session_date", TRAFFIC_SOURCE, "device_type"]


def orders_session_context(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each order with its session's date, traffic source and device, null if unmatched."""
    amount_columns = ["order_revenue_usd", "order_profit_usd"]
    orders = _join_orders_to_sessions(
        open_star(spark, source), "order_created_at", *amount_columns
    )
    return orders.selectExpr(
        "order_id", "order_created_at", *SESSION_CONTEXT_COLUMNS, *amount_columns
    )


def orders_items_product(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each order item with its product and session attributes, null if unmatched."""
    star = open_star(spark, source)
    orders = _join_orders_to_sessions(star)
    return (
        salted_join(
            deduplicate_by_key(star.items), orders, "order_id", sample_from=star.items
        )
        .join(deduplicate_by_key(star.products), "product_id", "left")
        .selectExpr(
            "order_item_id",
            "order_id",
            "product_id",
            "product_name",
            *SESSION_CONTEXT_COLUMNS,
            "item_revenue_usd",
            "item_profit_usd",
        )
    )


def revenue_month_source(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return revenue, profit and refunds by the originating session's month and traffic source."""
    measures = [
        "sessions",
        "orders",
        "revenue_usd",
        "profit_usd",
        "refunds_usd",
        "net_revenue_per_session",
    ]
    return query_measures(
        open_star(spark, source), measures, by=["month_start", TRAFFIC_SOURCE]
    ).filter(HAS_DATE)


def product_month_performance(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return units sold, revenue, profit and refund rate by product and month of sale."""
    star = open_star(spark, source)
    measures = {
        "units": "count(*)",
        "revenue_usd": sum_money("item_revenue_usd"),
        "profit_usd": sum_money("item_profit_usd"),
        "refunded_units": "count(refunded_usd)",
        "refunds_usd": sum_money("refunded_usd"),
        "refund_rate_pct": percent("count(refunded_usd)", "count(*)"),
    }
    return (
        deduplicate_by_key(star.items.filter("order_item_created_at IS NOT NULL"))
        .join(sum_refunds_by(star, "order_item_id"), "order_item_id", "left")
        .groupBy(
            *named_columns(month_start=month_start("order_item_created_at")),
            "product_id",
        )
        .agg(*named_columns(**measures))
        .join(deduplicate_by_key(star.products), "product_id", "left")
        .selectExpr("month_start", "product_id", "product_name", *measures)
    )


def product_cross_sell(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return add-on sales and the attach rate for each pair of primary and add-on product."""
    star = open_star(spark, source)
    orders = deduplicate_by_key(star.orders.filter("primary_product_id IS NOT NULL"))
    primary_order_counts = orders.groupBy("primary_product_id").agg(
        *named_columns(primary_orders="count(*)")
    )
    return (
        deduplicate_by_key(
            star.items.filter("is_primary_item = 0 AND product_id IS NOT NULL")
        )
        .groupBy("order_id", *named_columns(addon_product_id="product_id"))
        .agg(*named_columns(units="count(*)", revenue_usd="sum(item_revenue_usd)"))
        .join(orders, "order_id")
        .groupBy("primary_product_id", "addon_product_id")
        .agg(
            *named_columns(
                orders_with_addon="count(*)",
                addon_units="sum(units)",
                addon_revenue_usd=sum_money("revenue_usd"),
            )
        )
        .join(primary_order_counts, "primary_product_id")
        .selectExpr(
            "primary_product_id",
            "addon_product_id",
            "primary_orders",
            "orders_with_addon",
            "addon_units",
            "addon_revenue_usd",
            f"{percent('orders_with_addon', 'primary_orders')} AS attach_rate_pct",
        )
    )


def refund_maturity(
    spark: SparkSession,
    source: StarSource,
    spans: Sequence[int] = (7, 14, 30, 60),
    as_of: date | None = None,
) -> DataFrame:
    """Return the percentage of units refunded within each of ``spans`` days, by month of sale.

    To compare monthly cohorts at the same age, each span includes only units at least that old on
    ``as_of`` (default: the latest sale or refund date). The rate is null if no units qualify.
    Refunds dated before the sale date are ignored.
    """
    star = open_star(spark, source)
    items = deduplicate_by_key(star.items.filter("order_item_created_at IS NOT NULL"))
    items = items.selectExpr("order_item_id", "date(order_item_created_at) AS sold_on")
    refunds = star.refunds.selectExpr(
        "order_item_id", "date(refund_created_at) AS refunded_on"
    )
    activity_dates = star.items.selectExpr("date(order_item_created_at) day").union(
        refunds.select("refunded_on")
    )
    as_of_date = F.lit(as_of) if as_of else activity_dates.agg(F.max("day")).scalar()
    days_to_refund_expr = (
        "min(datediff(refunded_on, sold_on)) FILTER (WHERE refunded_on >= sold_on)"
    )
    refund_rate_exprs = {
        f"refunded_{span}d_pct": percent(
            f"count_if(age >= {span} AND wait <= {span})", f"count_if(age >= {span})"
        )
        for span in spans
    }
    return (
        items.join(refunds.distinct(), "order_item_id", "left")
        .groupBy("order_item_id", "sold_on")
        .agg(*named_columns(wait=days_to_refund_expr))
        .withColumn("age", F.datediff(as_of_date, "sold_on"))
        .groupBy(named_columns(month_start=month_start("sold_on")))
        .agg(*named_columns(units="count(*)", **refund_rate_exprs))
    )


def _join_orders_to_sessions(star: Star, *order_columns: str) -> DataFrame:
    orders = deduplicate_by_key(star.orders).select(
        "order_id", SESSION_ID, *order_columns
    )
    sessions = deduplicate_by_key(star.sessions).select(SESSION_CONTEXT_COLUMNS)
    return salted_join(orders, sessions, SESSION_ID, sample_from=star.orders)
