"""Tests that hot keys are detected and split evenly without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.operators import ordered
from footfall.operators.ordered import OrderedGroups
from footfall.operators.sequences import count_completed_steps
from footfall.operators.skew import find_hot_keys, salted_join
from footfall.scratch import materialize
from tests.support import collect_sorted_rows

NUM_ROWS = 6_000

# In each scenario, half of the rows share a single key.
SKEW_SCENARIOS = {
    "spread over time": (
        "if(id % 2 = 0, 7, id % 500)",
        "nullif(id * 31 % 997, 5)",
        "id",
    ),
    "null key": ("if(id % 2 = 0, NULL, id % 500)", "id * 31 % 997", "id"),
    "one instant": ("if(id % 2 = 0, 7, id % 500)", "3L", "id"),
    "all undated": ("if(id % 2 = 0, 7, id % 500)", "bigint(NULL)", "id"),
    "copies of one row": ("if(id % 2 = 0, 7, id % 500)", "id % 2 * id", "id % 2 * id"),
}


@pytest.fixture(scope="module", params=SKEW_SCENARIOS)
def events(request, strained):
    key_expr, time_expr, event_expr = SKEW_SCENARIOS[request.param]
    df = strained.range(NUM_ROWS).select(
        named_columns(key=key_expr, moment=time_expr, event=event_expr)
    )
    return materialize(
        df.selectExpr("*", "nullif(pmod(hash(event), 9), 4) AS value"), "events"
    )


@pytest.mark.parametrize("derived", [False, True])
def test_hot_key_is_split_into_bounded_slices(events, derived):
    if derived:
        events = events.filter("event < 99").union(events.filter("event >= 99"))
    groups = OrderedGroups(events, "key", ["moment", "event"])
    (max_slice_rows,) = (
        groups.sliced(events)
        .groupBy(groups.slice_key)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert groups.is_split
    assert max_slice_rows < NUM_ROWS / 12


def test_split_windows_match_native_windows(events):
    window = Window.partitionBy("key").orderBy(F.asc_nulls_last("moment"), "event")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    sparse_expr = "if(event % 1500 = 0, event, NULL)"
    expected_df = events.select(
        "*",
        F.row_number().over(window),
        F.expr("count_if(value > 5)").over(running_window),
        F.expr(f"max({sparse_expr})").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lead("value").over(window),
        F.expr(f"lead({sparse_expr}) IGNORE NULLS").over(window),
        F.expr("lag(value) IGNORE NULLS").over(window),
    )
    result_df = OrderedGroups(events, "key", ["moment", "event"]).annotate(
        events,
        place=ordered.row_number(),
        high=ordered.running_count("value > 5"),
        greatest=ordered.preceding_max(sparse_expr),
        next=ordered.lead("struct(value)"),
        next_rare=ordered.lead(sparse_expr, skip_nulls=True),
        previous=ordered.lag("value", skip_nulls=True),
    )
    assert collect_sorted_rows(
        result_df.withColumn("next", F.col("next.value"))
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END"
    left_df = strained.range(NUM_ROWS).selectExpr(f"{key_expr} AS key", "id")
    right_df = strained.range(900).selectExpr("id % 600 AS key", "id AS label")
    salted_df = salted_join(left_df, right_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(3_000_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    hot_keys = {key.value: key for key in find_hot_keys(df, "key")}
    assert hot_keys.keys() == {-1, None}
    assert hot_keys[-1].rows == pytest.approx(1_000_000, rel=0.2)
    assert hot_keys[-1].slices >= 8


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(500_000).selectExpr("id % 1000 AS key", "id")
    assert not OrderedGroups(df, "key", ["id"]).is_split


@pytest.mark.parametrize(
    ("places", "steps"),
    [
        ((10, 2_000, 5_990), 3),
        ((10, 11, 12), 3),
        ((10, 11, 5_000), 3),
        ((10, 5_000, 5_001), 3),
        ((10, 5_001, 5_000), 2),
        ((3_000, 10, 5_000), 1),
        ((-1, 10, 20), 0),
    ],
)
def test_steps_are_matched_across_slices(strained, places, steps):
    df = strained.range(NUM_ROWS).selectExpr("'only' AS key", "id")
    groups = OrderedGroups(df, "key", ["id"])
    result_df = count_completed_steps(
        groups, df, [f"id = {position}" for position in places]
    )
    assert groups.is_split
    assert collect_sorted_rows(result_df) == [("only", steps)]
