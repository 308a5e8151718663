"""Build the five fact tables. Each raw row maps to one fact row; duplicates are preserved."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.labels import page_type, traffic_source
from footfall.functions.times import date_key
from footfall.operators.ordered import OrderedGroups, row_number
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.schemas import ITEMS, ORDERS, PAGEVIEWS, REFUNDS, SESSIONS
from footfall.sources.tables import RawTables

SESSION_ID = "website_session_id"
TRAFFIC_SOURCE = "traffic_source_type"
PAGEVIEW_ID = "website_pageview_id"
PAGEVIEW_ORDER = ("pageview_created_at", PAGEVIEW_ID)
PROFIT_EXPR = "price_usd - cogs_usd"


def build_session_facts(sessions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build session facts, deriving the date, hour, lowercase device type and traffic source."""
    return sessions.selectExpr(
        "website_session_id",
        "user_id",
        f"{date_key('created_at')} AS session_date_key",
        "created_at",
        "date(created_at) AS session_date",
        "hour(created_at) AS session_hour",
        "is_repeat_session",
        "lower(device_type) AS device_type",
        "utm_source",
        "utm_campaign",
        "utm_content",
        "http_referer",
        f"{traffic_source(rules)} AS traffic_source_type",
    )


def build_pageview_facts(
    pageviews: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build pageview facts with a date key and page type. ``number_pageviews`` adds page order."""
    return pageviews.selectExpr(
        "website_pageview_id",
        "website_session_id",
        f"{date_key('created_at')} AS pageview_date_key",
        "created_at AS pageview_created_at",
        "pageview_url",
        f"{page_type(rules)} AS page_type",
    )


def order_pageviews_by_session(views: DataFrame) -> OrderedGroups:
    """Group pageview facts by session, ordered by timestamp (nulls last) and then by ID."""
    return OrderedGroups(views, SESSION_ID, PAGEVIEW_ORDER)


def number_pageviews(
    views: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add ``page_order``, the row number within each session, and ``is_first_pageview``.

    Duplicates get consecutive numbers. Pageviews with a null session ID are treated as one session.
    ``sample_from`` is an optional DataFrame with roughly the same rows that is cheaper to scan
    for skewed sessions.
    """
    session_groups = order_pageviews_by_session(
        views if sample_from is None else sample_from
    )
    numbered_df = session_groups.annotate(views, page_order=row_number())
    return numbered_df.selectExpr("*", "int(page_order = 1) AS is_first_pageview")


def build_order_facts(orders: DataFrame) -> DataFrame:
    """Build order facts, deriving the date key and profit."""
    return orders.selectExpr(
        "order_id",
        "website_session_id",
        "user_id",
        f"{date_key('created_at')} AS order_date_key",
        "created_at AS order_created_at",
        "primary_product_id",
        "items_purchased",
        "price_usd AS order_revenue_usd",
        "cogs_usd AS order_cogs_usd",
        f"{PROFIT_EXPR} AS order_profit_usd",
    )


def build_item_facts(items: DataFrame) -> DataFrame:
    """Build order item facts, deriving the date key and profit."""
    return items.selectExpr(
        "order_item_id",
        "order_id",
        "product_id",
        f"{date_key('created_at')} AS order_item_date_key",
        "created_at AS order_item_created_at",
        "is_primary_item",
        "price_usd AS item_revenue_usd",
        "cogs_usd AS item_cogs_usd",
        f"{PROFIT_EXPR} AS item_profit_usd",
    )


def refund_facts(refunds: DataFrame) -> DataFrame:
    """Build refund facts, deriving the date key."""
    return refunds.selectExpr(
        "order_item_refund_id",
        "order_item_id",
        "order_id",
        f"{date_key('created_at')} AS refund_date_key",
        "created_at AS refund_created_at",
        "refund_amount_usd",
    )


def fact_website_sessions(
    spark: SparkSession, raw: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the session fact table from the raw tables at the given location."""
    return build_session_facts(RawTables(spark, raw)[SESSIONS], rules)


def fact_pageviews(
    spark: SparkSession, raw: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the pageview fact table, with page order, from the raw tables at the given location."""
    return number_pageviews(
        build_pageview_facts(RawTables(spark, raw)[PAGEVIEWS], rules)
    )


def fact_orders(spark: SparkSession, raw: str) -> DataFrame:
    """Build the order fact table from the raw tables at the given location."""
    return build_order_facts(RawTables(spark, raw)[ORDERS])


def fact_order_items(spark: SparkSession, raw: str) -> DataFrame:
    """Build the order item fact table from the raw tables at the given location."""
    return build_item_facts(RawTables(spark, raw)[ITEMS])


def fact_refunds(spark: SparkSession, raw: str) -> DataFrame:
    """Build the refund fact table from the raw tables at the given location."""
    return refund_facts(RawTables(spark, raw)[REFUNDS])
