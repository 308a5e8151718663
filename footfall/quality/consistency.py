"""Consistency checks within and across raw tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import literal, named_columns
from footfall.functions.times import month_start, seconds_between
from footfall.operators.frames import union_all, deduplicate_by_key
from footfall.operators.ordered import OrderedGroups, preceding_max
from footfall.operators.skew import salted_join
from footfall.sources.schemas import (
    FOREIGN_KEYS,
    ITEMS,
    ORDERS,
    PAGEVIEWS,
    REFUNDS,
    SESSIONS,
)
from footfall.sources.tables import RawTables

# Thresholds for counting late-arriving pageviews, in seconds.
DELAY_THRESHOLDS_SECONDS = {"over_minute": 60, "over_hour": 3_600, "over_day": 86_400}


def dq_orphan_keys(spark: SparkSession, raw: str) -> DataFrame:
    """For each foreign key, count child rows whose value is null or missing from the parent.

    Child rows are aggregated by key first, so a skewed key is joined only once, even if it
    accounts for a third of the rows.
    """
    raw_tables = RawTables(spark, raw)
    agg_columns = named_columns(
        child_rows="coalesce(sum(uses), 0)",
        null_rows="coalesce(sum(uses) FILTER (WHERE value IS NULL), 0)",
        orphan_rows="coalesce(sum(uses) FILTER (WHERE value IS NOT NULL AND known IS NULL), 0)",
        orphan_values="count_if(value IS NOT NULL AND known IS NULL)",
    )
    results = []
    for child, child_column, parent, parent_column in FOREIGN_KEYS:
        child_key_counts = (
            raw_tables[child]
            .groupBy(named_columns(value=child_column))
            .agg(*named_columns(uses="count(*)"))
        )
        parent_keys = (
            raw_tables[parent]
            .select(named_columns(value=parent_column, known="true"))
            .distinct()
        )
        label_columns = named_columns(
            child_table=literal(child.name), child_column=literal(child_column)
        )
        results.append(
            child_key_counts.join(parent_keys, "value", "left").agg(
                *label_columns, *agg_columns
            )
        )
    return union_all(results)


def dq_order_totals(spark: SparkSession, raw: str) -> DataFrame:
    """Return one row per mismatch between an order and its items, using null-safe equality."""
    raw_tables = RawTables(spark, raw)
    item_totals = (
        deduplicate_by_key(raw_tables[ITEMS])
        .groupBy("order_id")
        .agg(
            *named_columns(
                items="count(*)",
                items_price="sum(price_usd)",
                items_cogs="sum(cogs_usd)",
                primaries="count_if(is_primary_item = 1)",
                primary_product="max(if(is_primary_item = 1, product_id, NULL))",
            )
        )
    )
    problems_expr = _explode_problems_expr(
        ("no_items", "items IS NULL"),
        item_count="NOT items_purchased <=> items",
        price="NOT price_usd <=> items_price",
        cogs="NOT cogs_usd <=> items_cogs",
        primary_product="NOT (primaries = 1 AND primary_product <=> primary_product_id)",
    )
    orders = deduplicate_by_key(raw_tables[ORDERS]).join(
        item_totals, "order_id", "left"
    )
    return orders.selectExpr(
        "order_id", problems_expr, "coalesce(items, 0) AS items_found"
    )


def dq_refunds(spark: SparkSession, raw: str) -> DataFrame:
    """Return one row per mismatch between a refund and its item. Comparisons with null pass."""
    raw_tables = RawTables(spark, raw)
    refunds = deduplicate_by_key(raw_tables[REFUNDS])
    refund_totals = refunds.groupBy("order_item_id").agg(
        *named_columns(paid_back="sum(refund_amount_usd)")
    )
    items = (
        deduplicate_by_key(raw_tables[ITEMS])
        .selectExpr(
            "order_item_id", "order_id AS sold_in", "created_at AS sold_at", "price_usd"
        )
        .join(refund_totals, "order_item_id")
        .selectExpr("*", "true AS known")
    )
    problems_expr = _explode_problems_expr(
        ("unknown_item", "known IS NULL"),
        wrong_order="order_id != sold_in",
        before_sale="created_at < sold_at",
        over_refund="paid_back > price_usd",
    )
    return salted_join(
        refunds, items, "order_item_id", sample_from=raw_tables[REFUNDS]
    ).selectExpr(
        "order_item_refund_id", problems_expr, "order_item_id", "refund_amount_usd"
    )


def dq_repeat_flag(spark: SparkSession, raw: str) -> DataFrame:
    """Return sessions whose ``is_repeat_session`` flag is null or contradicts the user's history.

    Each user's first session is joined back on session id rather than user id to avoid skew.
    """
    sessions = RawTables(spark, raw)[SESSIONS].dropna(subset=["user_id", "created_at"])
    first_session_expr = (
        "min(struct(created_at, website_session_id)).website_session_id"
    )
    first_sessions = sessions.groupBy("user_id").agg(
        *named_columns(website_session_id=first_session_expr, is_first="true")
    )
    return (
        deduplicate_by_key(sessions)
        .join(first_sessions.drop("user_id"), "website_session_id", "left")
        .selectExpr(
            "website_session_id",
            "user_id",
            "created_at",
            "is_repeat_session",
            "if(is_first, 0, 1) AS expected_flag",
        )
        .filter("NOT is_repeat_session <=> expected_flag")
    )


def dq_late_pageviews(spark: SparkSession, raw: str) -> DataFrame:
    """Summarize late-arriving pageviews by month.

    Delay is measured against the latest event time among earlier arrivals, with ids defining
    arrival order. Use the result to size the lookback window for a refresh.
    """
    pageviews = (
        RawTables(spark, raw)[PAGEVIEWS]
        .selectExpr(
            f"{PAGEVIEWS.key} AS id", "created_at", "created_at IS NOT NULL AS is_dated"
        )
        .filter("is_dated")
    )
    # All timestamped pageviews form one ordered group, which is split like any other skewed group.
    arrivals = OrderedGroups(pageviews, "is_dated", ["id"]).annotate(
        pageviews, newest=preceding_max("created_at"), previous_id=preceding_max("id")
    )
    delay_expr = seconds_between("created_at", "greatest(newest, created_at)")
    late_count_exprs = {
        name: f"count_if(delay > {seconds})"
        for name, seconds in DELAY_THRESHOLDS_SECONDS.items()
    }
    return (
        arrivals.filter("NOT previous_id <=> id")
        .select(named_columns(month_start=month_start("created_at"), delay=delay_expr))
        .groupBy("month_start")
        .agg(
            *named_columns(
                pageviews="count(*)", **late_count_exprs, max_delay_seconds="max(delay)"
            )
        )
    )


def _explode_problems_expr(override: tuple[str, str], **conditions: str) -> str:
    """Build a SQL expression that emits one ``problem`` row per true condition.

    If the ``override`` condition is true, only that problem is emitted.
    """
    override_name, override_condition = override
    problem_exprs = ", ".join(
        f"if({condition}, '{problem}', NULL)"
        for problem, condition in conditions.items()
    )
    return f"explode(if({override_condition}, array('{override_name}'), array_compact(array({problem_exprs})))) AS problem"
