"""Period-over-period comparisons for months and arbitrary date ranges."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from footfall.functions.columns import literal, named_columns
from footfall.functions.numbers import percent
from footfall.functions.times import month_index


class Period(NamedTuple):
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def days(self) -> list[date]:
        """Return every date in the period, in order."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def months(self) -> list["Period"]:
        """Split the period at calendar month boundaries."""
        start_dates = (day for day in self.days() if day.day == 1 or day == self.start)
        return [
            Period(start, min(_month_end(start), self.end)) for start in start_dates
        ]

    def moved_back(self, months: int) -> "Period":
        """Shift the period back by ``months`` months. Month-end dates remain month-end dates."""
        return Period(*(_subtract_months(day, months) for day in self))


def lag_months_expr(value: str, months: int, partition_by: str | None = None) -> str:
    """Build SQL for the value exactly ``months`` calendar months before ``month_start``, or null.

    Uses a range frame because ``lag`` would skip over missing months. The DataFrame must have one
    row per month, or one per month and combination of the ``partition_by`` columns.
    """
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    frame_clause = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
    dated_value = f"if(month_start IS NULL, NULL, {value})"
    return f"max({dated_value}) OVER ({partition_clause}ORDER BY {month_index('month_start')} {frame_clause})"


def compare_periods(
    periods: DataFrame, measures: Sequence[str], key: Sequence[str] = ("month_start",)
) -> DataFrame:
    """Unpivot to one row per period and measure, with month-over-month and year-over-year change.

    Each measure requires the columns ``<measure>_previous_month`` and ``<measure>_prior_year``.
    """
    stack_args = ", ".join(
        f"{literal(name)}, double({name}), double({name}_previous_month), double({name}_prior_year)"
        for name in measures
    )
    pct_change_cols = named_columns(
        mom_pct=percent("measure_value - previous_month", "previous_month"),
        py_pct=percent("measure_value - prior_year", "prior_year"),
    )
    stack_aliases = "measure, measure_value, previous_month, prior_year"
    unpivoted_df = periods.selectExpr(
        *key, f"stack({len(measures)}, {stack_args}) AS ({stack_aliases})"
    )
    return unpivoted_df.select("*", *pct_change_cols)


def _month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


def _subtract_months(day: date, months: int) -> date:
    year, month = divmod(12 * day.year + day.month - 1 - months, 12)
    last_day = _month_end(date(year, month + 1, 1))
    return (
        last_day
        if day == _month_end(day)
        else last_day.replace(day=min(day.day, last_day.day))
    )
