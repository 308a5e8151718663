"""Funnel reports: session counts and drop-off at each stage from entry to order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import literal, sql_literals, named_columns
from footfall.functions.numbers import percent
from footfall.operators.frames import union_all
from footfall.operators.sequences import count_completed_steps
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE, order_pageviews_by_session
from footfall.star.measures import HAS_DATE, Field
from footfall.star.model import Star, StarSource, open_star
from footfall.star.rollup import roll_up
from footfall.star.semantic import NO_SLICERS, Slicers, query_measures

STEP_RATE = percent("sessions", "previous_sessions")
DROP_OFF_RATE = percent("previous_sessions - sessions", "previous_sessions")
COMPLETION_RATE = percent("sessions", "entry_sessions")


def funnel_overall(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count sessions reaching each stage in any order, with step and cumulative rates."""
    rate_cols = named_columns(
        step_rate_pct=STEP_RATE, cumulative_rate_pct=COMPLETION_RATE
    )
    funnel_df = _build_unordered_funnel(open_star(spark, source))
    return funnel_df.select("stage_order", "stage", "sessions", *rate_cols)


def funnel_by_source(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return drop-off and cumulative completion rates by traffic source and stage."""
    rate_cols = named_columns(
        drop_off_pct=DROP_OFF_RATE, completion_pct=COMPLETION_RATE
    )
    funnel_df = _build_unordered_funnel(open_star(spark, source), by=[TRAFFIC_SOURCE])
    return funnel_df.select(
        TRAFFIC_SOURCE, "stage_order", "stage", "sessions", *rate_cols
    )


def funnel_trend_by_dimension(
    spark: SparkSession,
    source: StarSource,
    dimensions: Sequence[str] = (TRAFFIC_SOURCE, "device_type", "is_repeat_session"),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Return the monthly funnel per dimension member, with previous-month and prior-year values.

    Null is treated as a regular member. Comparison values are null if the member had no sessions
    in that period. All dimensions share one shuffle of pageviews and one of orders.
    """
    if not dimensions:
        raise ValueError("Name at least one dimension")
    star = open_star(spark, source)
    trend_measures = [
        _get_trend_measures(step)
        for step in (None, *star.rules.funnel_columns, "converted")
    ]
    measures, stage_structs = {}, []
    for stage_order, (stage, stage_measures) in enumerate(
        zip(star.rules.stages, trend_measures, strict=True), 1
    ):
        measures |= {
            f"{column}_{stage_order}": measure
            for column, measure in stage_measures.items()
        }
        fields = ", ".join(
            f"{column}_{stage_order} AS {column}" for column in stage_measures
        )
        stage_structs.append(
            f"struct({stage_order} AS stage_order, {literal(stage)} AS stage, {fields})"
        )
    return union_all(
        query_measures(
            star, measures, list(dict.fromkeys([dimension, "month_start"])), slicers
        )
        .filter(HAS_DATE)
        .selectExpr(
            f"{literal(dimension)} AS dimension",
            f"string({dimension}) AS member",
            "month_start",
            f"inline(array({', '.join(stage_structs)}))",
        )
        for dimension in dimensions
    )


def largest_drop_off(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the stage transition that loses the most sessions, choosing the earliest on a tie."""
    transition_cols = named_columns(
        from_stage="previous_stage",
        to_stage="stage",
        sessions_lost="previous_sessions - sessions",
        drop_off_pct=DROP_OFF_RATE,
    )
    return (
        _build_unordered_funnel(open_star(spark, source))
        .filter("stage_order > 1")
        .orderBy(F.expr("sessions - previous_sessions"), "stage_order")
        .limit(1)
        .select(transition_cols)
    )


def funnel_strict(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count sessions reaching each stage in funnel order, allowing other pages in between."""
    star = open_star(spark, source)
    pages = star.rules.funnel_pages
    pageviews_df = star.pageviews.filter(f"page_type IN ({sql_literals(pages)})")
    step_conditions = [f"page_type = {literal(page)}" for page in pages]
    progress_df = count_completed_steps(
        order_pageviews_by_session(pageviews_df), pageviews_df, step_conditions
    )
    stage_conditions = [
        "true",
        *(f"steps >= {step}" for step in range(1, len(pages) + 1)),
        f"steps = {len(pages)} AND converted",
    ]
    count_exprs = {
        f"stage_{index}": f"count_if({condition})"
        for index, condition in enumerate(stage_conditions)
    }
    totals_df = (
        roll_up(star, ["converted"])
        .join(progress_df, SESSION_ID, "left")
        .agg(*named_columns(**count_exprs))
    )
    return _unpivot_stages(totals_df, list(count_exprs), star.rules.stages).select(
        "stage_order", "stage", "sessions", *named_columns(step_rate_pct=STEP_RATE)
    )


def _get_trend_measures(step: str | None) -> dict[str, str | Field]:
    """Map a stage's trend columns to measures. The entry stage (``step=None``) has null rates."""
    sessions_measure = f"{step}_sessions" if step else "sessions"

    def get_rate_measure(name: str) -> str | Field:
        return f"{step}_{name}" if step else Field("double(NULL)")

    return {
        "sessions": sessions_measure,
        "step_rate_pct": get_rate_measure("step_rate_pct"),
        "drop_off_pct": get_rate_measure("drop_off_pct"),
        "previous_month_sessions": f"{sessions_measure}_previous_month",
        "prior_year_sessions": f"{sessions_measure}_prior_year",
        "mom_pct": f"{sessions_measure}_mom_pct",
        "py_pct": f"{sessions_measure}_py_pct",
        "previous_month_drop_off_pct": get_rate_measure("drop_off_pct_previous_month"),
        "prior_year_drop_off_pct": get_rate_measure("drop_off_pct_prior_year"),
    }


def _build_unordered_funnel(star: Star, by: Sequence[str] = ()) -> DataFrame:
    page_measures = (f"{page}_sessions" for page in star.rules.funnel_columns)
    count_cols = ["sessions", *page_measures, "converted_sessions"]
    return _unpivot_stages(
        query_measures(star, count_cols, by), count_cols, star.rules.stages, by
    )


def _unpivot_stages(
    totals_df: DataFrame,
    count_cols: Sequence[str],
    stages: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot count columns to one row per stage, including the previous stage and its count."""
    current_values = [
        f"{literal(stage)}, {count_col}"
        for stage, count_col in zip(stages, count_cols, strict=True)
    ]
    previous_values = ["NULL, NULL", *current_values]
    stack_args = ", ".join(
        f"{i + 1}, {values}, {previous_values[i]}"
        for i, values in enumerate(current_values)
    )
    return totals_df.selectExpr(
        *by,
        f"{count_cols[0]} AS entry_sessions",
        f"stack({len(stages)}, {stack_args})"
        " AS (stage_order, stage, sessions, previous_stage, previous_sessions)",
    )
