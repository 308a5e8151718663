"""Page navigation reports. Pageviews without a session ID are excluded unless noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.functions.numbers import percent
from footfall.functions.times import minute_index, seconds_between
from footfall.operators.frames import deduplicate_by_key
from footfall.operators.ordered import lead, row_number
from footfall.operators.skew import salted_join
from footfall.scratch import materialize
from footfall.star.facts import (
    SESSION_ID,
    PAGEVIEW_ID,
    PAGEVIEW_ORDER,
    order_pageviews_by_session,
)
from footfall.star.model import Star, StarSource, open_star
from footfall.star.rollup import SESSION_DURATION_EXPR


def get_session_pageviews(star: Star) -> DataFrame:
    """Return pageviews with non-null pageview and session IDs, even if no session row matches."""
    return star.pageviews.filter(
        f"{SESSION_ID} IS NOT NULL AND {PAGEVIEW_ID} IS NOT NULL"
    )


def with_next_pageview(pageviews_df: DataFrame, column: str) -> DataFrame:
    """Add ``next_value``, the value of ``column`` in the session's next pageview, and three flags.

    Duplicates are adjacent after sorting, so the same pass detects them: ``counts`` is true only
    on the last row for each pageview. ``is_entry`` and ``is_exit`` are each true on one row per
    session. Like the timestamp, ``column`` may be null only in a session's trailing pageviews.
    """
    annotated_df = order_pageviews_by_session(pageviews_df).annotate(
        pageviews_df,
        next_id=lead(PAGEVIEW_ID),
        next_value=lead(column),
        place=row_number(),
    )
    flag_cols = named_columns(
        counts=f"NOT next_id <=> {PAGEVIEW_ID}",
        is_entry="place = 1",
        is_exit="next_id IS NULL",
    )
    return annotated_df.select("*", *flag_cols)


def page_transitions(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count transitions between page types, with ``entry`` and ``exit`` as session boundaries."""
    pageviews_df = with_next_pageview(
        get_session_pageviews(open_star(spark, source)), "page_type"
    )
    share_expr = percent("moves", "sum(moves) OVER (PARTITION BY from_page)")
    return (
        pageviews_df.selectExpr(
            "stack(2, is_entry, 'entry', page_type,"
            " counts, page_type, coalesce(next_value, 'exit')) AS (is_move, from_page, to_page)"
        )
        .filter("is_move")
        .groupBy("from_page", "to_page")
        .agg(*named_columns(moves="count(*)"))
        .select("*", *named_columns(share_pct=share_expr))
    )


def page_dwell_and_exits(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return pageviews, sessions, entries, exits and average time to the next pageview by URL."""
    pageviews_df = with_next_pageview(
        get_session_pageviews(open_star(spark, source)), "pageview_created_at"
    )
    dwell_seconds = seconds_between("pageview_created_at", "next_value")
    return pageviews_df.groupBy("pageview_url").agg(
        *named_columns(
            pageviews="count_if(counts)",
            sessions=f"count(DISTINCT {SESSION_ID})",
            entries="count_if(is_entry)",
            exits="count_if(is_exit)",
            exit_rate_pct=percent("count_if(is_exit)", "count_if(counts)"),
            avg_seconds_on_page=f"avg(if(counts, {dwell_seconds}, NULL))",
        )
    )


def pageviews_by_page_type(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count pageviews and distinct URLs by page type to check classification rule coverage.

    Includes pageviews without a session ID.
    """
    return (
        deduplicate_by_key(open_star(spark, source).pageviews)
        .groupBy("page_type")
        .agg(
            *named_columns(
                pageviews="count(*)", distinct_urls="count(DISTINCT pageview_url)"
            )
        )
        .select(
            "*",
            *named_columns(share_pct=percent("pageviews", "sum(pageviews) OVER ()")),
        )
    )


def runaway_sessions(
    spark: SparkSession,
    source: StarSource,
    max_pageviews: int = 25,
    max_seconds: int = 14_400,
) -> DataFrame:
    """Find sessions whose pageview count or duration skews averages, such as monitors and crawlers.

    A cheap count that includes duplicates selects candidates; only those get exact metrics.
    """
    pageviews_df = get_session_pageviews(open_star(spark, source)).select(
        SESSION_ID, *PAGEVIEW_ORDER, "pageview_url"
    )
    exceeds_threshold = f"pageviews > {max_pageviews} OR span_seconds > {max_seconds}"
    # Materialize the candidates so Spark knows their size and can broadcast them if small enough.
    candidates_df = materialize(
        pageviews_df.groupBy(SESSION_ID)
        .agg(
            *named_columns(
                pageviews="count(*)",
                span_seconds=f"coalesce({SESSION_DURATION_EXPR}, 0)",
            )
        )
        .filter(exceeds_threshold)
        .drop("pageviews"),
        "suspects",
    )
    session_cols = [SESSION_ID, "span_seconds"]
    return (
        salted_join(pageviews_df, candidates_df, SESSION_ID, "inner")
        .distinct()
        .withColumn("minute", F.expr(minute_index("pageview_created_at")))
        .groupingSets(
            [[*session_cols, "minute"], [*session_cols, "pageview_url"]],
            *session_cols,
            "minute",
            "pageview_url",
        )
        .agg(*named_columns(views="count(*)", per_minute="grouping(minute) = 0"))
        .groupBy(*session_cols)
        .agg(
            *named_columns(
                pageviews="sum(if(per_minute, views, 0))",
                distinct_urls="count(pageview_url)",
                peak_views_per_minute="max(if(minute IS NULL, 0, views))",
            )
        )
        .filter(exceeds_threshold)
        .select(
            SESSION_ID,
            "pageviews",
            "span_seconds",
            "distinct_urls",
            "peak_views_per_minute",
        )
    )


def visits_by_inactivity(
    spark: SparkSession, source: StarSource, idle_minutes: int = 30
) -> DataFrame:
    """Split sessions into visits at gaps longer than ``idle_minutes``, such as a tab left open.

    Timestamped pageviews are pre-aggregated per session into ``idle_minutes`` time buckets, which
    cannot contain such a gap. This bounds the rows per session by the number of time buckets.
    """
    time_bucket = f"floor({minute_index('pageview_created_at')} / {idle_minutes})"
    bucket_aggs = named_columns(
        started_at="min(pageview_created_at)",
        ended_at="max(pageview_created_at)",
        pageviews=f"count(DISTINCT {PAGEVIEW_ID})",
    )
    visit_aggs = named_columns(
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        pageviews="sum(pageviews)",
    )
    session_window = f"OVER (PARTITION BY {SESSION_ID} ORDER BY started_at)"
    is_new_visit = f"pause > INTERVAL {idle_minutes} MINUTES"
    return (
        get_session_pageviews(open_star(spark, source))
        .filter("pageview_created_at IS NOT NULL")
        .groupBy(SESSION_ID, *named_columns(clock_interval=time_bucket))
        .agg(*bucket_aggs)
        .selectExpr("*", f"started_at - lag(ended_at) {session_window} AS pause")
        .selectExpr("*", f"1 + count_if({is_new_visit}) {session_window} AS visit_no")
        .groupBy(SESSION_ID, "visit_no")
        .agg(*visit_aggs)
    )
