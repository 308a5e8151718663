"""Markov chain conversion models over page transitions and traffic source transitions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import named_columns
from footfall.operators.absorption import absorption_probabilities, solve_dense
from footfall.operators.frames import create_local_df
from footfall.operators.ordered import OrderedGroups, lead
from footfall.reports.navigation import get_session_pageviews, with_next_pageview
from footfall.reports.users import HAS_USER_AND_TIME, get_user_sessions
from footfall.scratch import materialize
from footfall.star.facts import SESSION_ID, TRAFFIC_SOURCE
from footfall.star.model import StarSource, open_star
from footfall.star.rollup import roll_up


def page_conversion_chance(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute each URL's conversion probability from the observed page transitions.

    Each pageview transitions to the next pageview's URL. A session's last pageview ends in a
    conversion if an order references the session, and in a drop-off otherwise. Pageviews without
    a URL are excluded.
    """
    star = open_star(spark, source)
    pageviews = with_next_pageview(
        get_session_pageviews(star).filter("pageview_url IS NOT NULL"), "pageview_url"
    )
    converted_sessions = star.orders.selectExpr(
        f"{SESSION_ID} AS join_key", "true AS bought"
    ).distinct()
    # Only exit pageviews need the join. The others use their own id as the join key to avoid skew
    # from long sessions, and any accidental matches are not counted.
    join_key = f"if(is_exit, {SESSION_ID}, website_pageview_id)"
    transitions = materialize(
        pageviews.filter("counts")
        .select(
            named_columns(state="pageview_url", target="next_value", join_key=join_key)
        )
        .join(converted_sessions, "join_key", "left")
        .groupBy("state", "target")
        .agg(
            *named_columns(weight="count(*)", won="count_if(bought AND target IS NULL)")
        ),
        "page-moves",
    )
    return (
        transitions.groupBy("state")
        .agg(*named_columns(moves="sum(weight)"))
        .join(absorption_probabilities(transitions), "state")
        .selectExpr("state AS pageview_url", "moves", "chance AS conversion_chance")
    )


def source_removal_effect(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute the removal effect and attributed conversions for each traffic source.

    A journey is a user's sessions up to one with an order (a conversion) or up to the last one
    (a drop-off). Spark counts the transitions between sources; the chain has one state per source
    and is solved on the driver.
    """
    star = open_star(spark, source)
    user_groups = OrderedGroups(
        get_user_sessions(star), "user_id", ["created_at", SESSION_ID]
    )
    sessions = roll_up(star, ["converted"]).filter(HAS_USER_AND_TIME)
    transitions = (
        user_groups.annotate(sessions, next_source=lead(TRAFFIC_SOURCE))
        .groupBy(
            named_columns(
                state=TRAFFIC_SOURCE, target="if(converted, NULL, next_source)"
            )
        )
        .agg(*named_columns(weight="count(*)", won="count_if(converted)"))
        .collect()
    )
    source_types = sorted({transition.state for transition in transitions})
    weights = np.zeros((len(source_types), len(source_types)))
    totals = np.zeros(len(source_types))
    conversions = np.zeros(len(source_types))
    for transition in transitions:
        state_index = source_types.index(transition.state)
        totals[state_index] += transition.weight
        conversions[state_index] += transition.won
        if transition.target is not None:
            weights[state_index, source_types.index(transition.target)] = (
                transition.weight
            )

    effects = attributed_conversions = [None] * len(source_types)
    if conversions.any():
        effects = _removal_effects(weights, totals, conversions)
        attributed_conversions = conversions.sum() * effects / effects.sum()
    schema = (
        f"{TRAFFIC_SOURCE} string, removal_effect double, attributed_conversions double"
    )
    return create_local_df(
        spark, zip(source_types, effects, attributed_conversions, strict=True), schema
    )


def _removal_effects(
    weights: np.ndarray, totals: np.ndarray, conversions: np.ndarray
) -> np.ndarray:
    # A session with no incoming transition starts a journey.
    start_counts = totals - weights.sum(axis=0)

    def compute_expected_conversions(active_mask: np.ndarray) -> float:
        return start_counts @ solve_dense(
            weights * active_mask[:, None], totals, conversions * active_mask
        )

    conversions_after_removal = np.array(
        [compute_expected_conversions(mask) for mask in 1 - np.eye(len(conversions))]
    )
    return (
        1
        - conversions_after_removal
        / compute_expected_conversions(np.ones(len(conversions)))
    ).clip(0, 1)
