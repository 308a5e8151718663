"""Skew-tolerant ordered window functions for groups of any size.

A standard window sorts each group in a single task. Here, each hot key's group is range-partitioned
into slices at sampled boundaries. The window runs per slice, and cross-slice values (a running
count, the next row) come from a one-row summary of each slice. Boundaries use the full sort key,
so a group splits evenly even if all its rows share one timestamp.

The rows are shuffled once. Without hot keys, the plan is just the standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.columns import named_columns
from footfall.operators.skew import (
    SAMPLES_PER_SLICE,
    row_index_salt,
    find_hot_keys,
    is_file_scan,
    filter_to_hot_keys,
)
from footfall.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into the four parts needed to evaluate it per slice.

    ``slice_summary`` is an aggregate over one slice. It may reference ``_place``, the sort key.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: str
    from_other_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return SlicedWindowFunction(
        lambda window: F.row_number().over(window).cast("long"),
        "count(*)",
        _sum_preceding,
        _add_slice_offset,
    )


def running_count(condition: str) -> SlicedWindowFunction:
    """Count the rows matching ``condition``, up to and including the current row."""
    count_expr = f"count_if({condition})"
    return SlicedWindowFunction(
        lambda window: F.expr(count_expr).over(_cumulative_window(window, 0)),
        count_expr,
        _sum_preceding,
        _add_slice_offset,
    )


def preceding_max(value: str) -> SlicedWindowFunction:
    """Return the maximum value over all preceding rows, or null for the first row."""
    return SlicedWindowFunction(
        lambda window: F.expr(f"max({value})").over(_cumulative_window(window, -1)),
        f"max({value})",
        lambda summary, window: F.max(summary).over(_cumulative_window(window, -1)),
        F.greatest,
    )


def lead(value: str, skip_nulls: bool = False) -> SlicedWindowFunction:
    """Return the next row's value, or the next non-null value if ``skip_nulls`` is set.

    Without ``skip_nulls``, a non-null value must not follow a null within a group. If it can, wrap
    the value in a struct.
    """
    return _build_offset_function(value, "lead", "min", skip_nulls)


def lag(value: str, skip_nulls: bool = False) -> SlicedWindowFunction:
    """Return the previous row's value. Null handling mirrors ``lead``."""
    return _build_offset_function(value, "lag", "max", skip_nulls)


class _SliceBoundaries(NamedTuple):
    """Slice boundaries for the hot keys.

    ``by_key`` holds each hot key's sorted boundaries and first slice id. ``most`` is the maximum
    number of boundaries per key. ``among_copies`` is true if rows with the same sort key fill at
    least one slice.
    """

    by_key: DataFrame
    most: int
    among_copies: bool


class OrderedGroups:
    """Rows grouped by ``key`` and sorted by the ``order_by`` columns, ascending with nulls last.

    The constructor samples ``rows`` to find hot keys and their slice boundaries. The boundaries
    are plain values, so they apply to any DataFrame with the same key and sort columns, such as
    one derived from ``rows``. Rows with the same sort key must be interchangeable.
    """

    def __init__(self, rows: DataFrame, key: str, order_by: Sequence[str]):
        self.key, self.order = key, list(order_by)
        self._hot = find_hot_keys(rows, key)
        self._cuts = self._draw_cuts(rows) if self._hot else None

    @property
    def is_split(self) -> bool:
        """Whether any group has more than one slice."""
        return self._cuts is not None

    @property
    def slice_key(self) -> list[str]:
        """The columns that identify a slice in the result of ``sliced``."""
        return [self.key, SLICE_COLUMN] if self.is_split else [self.key]

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice of the result of ``sliced``."""
        return Window.partitionBy(*self.slice_key).orderBy(
            *map(F.asc_nulls_last, self.order)
        )

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Assign rows to slices, so that the result has all ``slice_key`` columns.

        A hot key's slices get unique ids that increase in sort order. All other rows are in
        slice 0. Once sliced, rows can be annotated several times with a single shuffle.
        """
        if not self.is_split or SLICE_COLUMN in rows.columns:
            return rows
        if self._cuts.among_copies and not is_file_scan(rows):
            rows = materialize(rows, "copies")
        passthrough_cols = [*rows.columns, "_first_slice", "_cuts"]
        search_df = (
            rows.withColumn("_copy", row_index_salt(rows))
            .join(
                F.broadcast(self._cuts.by_key), F.expr(f"{self.key} <=> _key"), "left"
            )
            .selectExpr(
                *passthrough_cols,
                f"if(_cuts IS NULL, NULL, {self._place('_copy')}) AS _place",
                "0 AS _passed",
            )
        )
        # Binary search for the number of boundaries at or before the row, one projection per step.
        for bit in reversed(range(self._cuts.most.bit_length())):
            step = f"if(get(_cuts, _passed + {2**bit - 1}) <= _place, {2**bit}, 0)"
            search_df = search_df.selectExpr(
                *passthrough_cols, "_place", f"_passed + {step} AS _passed"
            )
        return search_df.selectExpr(
            *rows.columns, f"coalesce(_first_slice + _passed, 0) AS {SLICE_COLUMN}"
        )

    def annotate(
        self, rows: DataFrame, **window_funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function, evaluated over each whole group."""
        sliced_df, window = self.sliced(rows), self.window
        partial_df = sliced_df.withColumns(
            {name: func.within_slice(window) for name, func in window_funcs.items()}
        )
        if not self.is_split:
            return partial_df
        combined_cols = {
            name: func.combine(F.col(name), F.col(f"_other_{name}"))
            for name, func in window_funcs.items()
        }
        # The broadcast has one row per hot key slice, so at most MAX_SLICES rows.
        cross_slice_df = F.broadcast(self._from_other_slices(sliced_df, window_funcs))
        combined_df = partial_df.join(cross_slice_df, SLICE_COLUMN, "left").withColumns(
            combined_cols
        )
        return combined_df.selectExpr(*rows.columns, *window_funcs)

    def _place(self, *tie_breakers: str) -> str:
        """Build a sort key struct whose comparison order matches the row order."""
        sort_fields = (f"{name} IS NULL AS no_{name}, {name}" for name in self.order)
        return f"struct({', '.join([*sort_fields, *tie_breakers])})"

    def _draw_cuts(self, rows: DataFrame) -> _SliceBoundaries:
        """Sort a sample of each hot key's rows and place a boundary every SAMPLES_PER_SLICE rows.

        The boundaries are collected to the driver so they are never recomputed: the window, the
        summaries and any retried task must all see the same values.
        """
        rows_per_slice = sum(hot_key.rows for hot_key in self._hot) / sum(
            hot_key.slices for hot_key in self._hot
        )
        sorted_sample = f"sort_array(collect_list({self._place('_copy')}))"
        boundaries_df = (
            filter_to_hot_keys(rows, self.key, self._hot)
            .sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=1)
            .withColumn("_copy", F.expr("xxhash64(monotonically_increasing_id())"))
            .groupBy(named_columns(_key=self.key))
            .agg(
                *named_columns(
                    _cuts=f"filter({sorted_sample}, (place, n) -> (n + 1) % {SAMPLES_PER_SLICE} = 0)"
                )
            )
        )
        arrow_table = boundaries_df.toArrow()
        max_boundaries = max(map(len, arrow_table["_cuts"]), default=0)
        first_slice_ids = pa.array(
            [1 + i * (max_boundaries + 1) for i in range(len(arrow_table))], pa.int32()
        )
        indexed_table = arrow_table.append_column("_first_slice", first_slice_ids)
        schema = StructType(list(boundaries_df.schema)).add("_first_slice", "integer")
        unsalted_bounds = [
            [bound | {"_copy": 0} for bound in bounds]
            for bounds in arrow_table["_cuts"].to_pylist()
        ]
        has_ties = any(
            left == right
            for bounds in unsalted_bounds
            for left, right in pairwise(bounds)
        )
        return _SliceBoundaries(
            rows.sparkSession.createDataFrame(indexed_table, schema),
            max_boundaries,
            has_ties,
        )

    def _from_other_slices(
        self, sliced_df: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        summaries = (
            filter_to_hot_keys(sliced_df, self.key, self._hot)
            .selectExpr("*", f"{self._place()} AS _place")
            .groupBy(self.slice_key)
            .agg(
                *(
                    F.expr(f"{func.slice_summary} AS {name}")
                    for name, func in window_funcs.items()
                )
            )
        )
        cross_slice_window = Window.partitionBy(self.key).orderBy(SLICE_COLUMN)
        cross_slice_cols = (
            func.from_other_slices(name, cross_slice_window).alias(f"_other_{name}")
            for name, func in window_funcs.items()
        )
        return summaries.select(SLICE_COLUMN, *cross_slice_cols)


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _sum_preceding(summary: str, window: WindowSpec) -> Column:
    return F.sum(summary).over(_cumulative_window(window, -1))


def _add_slice_offset(within_slice: Column, earlier: Column) -> Column:
    return within_slice + F.zeroifnull(earlier)


def _build_offset_function(
    value: str, offset_func: str, summary_func: str, skip_nulls: bool
) -> SlicedWindowFunction:
    def apply_offset(column: str, window: WindowSpec) -> Column:
        return F.expr(
            f"{offset_func}({column}) {'IGNORE NULLS' if skip_nulls else ''}"
        ).over(window)

    sortable_value = f"struct(_place, {value} AS value)"
    if skip_nulls:
        sortable_value = f"if({value} IS NULL, NULL, {sortable_value})"
    return SlicedWindowFunction(
        lambda window: apply_offset(value, window),
        f"{summary_func}({sortable_value}).value",
        apply_offset,
        F.coalesce,
    )
