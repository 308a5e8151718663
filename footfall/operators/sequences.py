"""Match a fixed sequence of steps against ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.ordered import SLICE_COLUMN, OrderedGroups


def count_completed_steps(
    groups: OrderedGroups, df: DataFrame, conditions: Sequence[str]
) -> DataFrame:
    """Count the ``steps`` that each group completes in order, starting from the first.

    A row matches a step if it meets that step's condition. Matching rows need not be consecutive.

    Slices of a hot key are processed independently, without the progress of preceding slices. For
    every step, each slice therefore computes the minimum number of previously completed steps
    needed to complete that step within the slice. These per-slice summaries are then folded in
    order.
    """
    preceding_window = groups.window.rowsBetween(Window.unboundedPreceding, -1)
    df = groups.sliced(df)
    for step, condition in enumerate(conditions):
        required_steps = F.lit(step)
        if step:
            required_steps = F.least(
                required_steps, F.min(f"_needed_{step - 1}").over(preceding_window)
            )
        df = df.withColumn(f"_needed_{step}", F.when(F.expr(condition), required_steps))

    summary = F.array(
        *(F.min(f"_needed_{step}") for step in range(len(conditions)))
    ).alias("needed")
    slice_summaries = df.groupBy(*groups.slice_key).agg(summary)

    def build_progress_expr(required: str, completed: str) -> str:
        step_exprs = (
            f"if({required}[{step}] <= {completed}, {step + 1}, 0)"
            for step in range(len(conditions))
        )
        return f"greatest({completed}, {', '.join(step_exprs)})"

    if not groups.is_split:
        return slice_summaries.selectExpr(
            groups.key, f"{build_progress_expr('needed', '0')} AS steps"
        )
    sorted_summaries = f"sort_array(collect_list(struct({SLICE_COLUMN}, needed)))"
    fold_expr = f"aggregate({sorted_summaries}, 0, (done, slice) -> {build_progress_expr('slice.needed', 'done')})"
    return slice_summaries.groupBy(groups.key).agg(F.expr(fold_expr).alias("steps"))
