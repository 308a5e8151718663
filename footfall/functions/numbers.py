"""SQL expressions for percentages and monetary amounts."""


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage, or null if the denominator is 0."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def rounded_percent(numerator: str, denominator: str) -> str:
    """Compute ``percent`` for two counts, rounded half up to two decimal places.

    Rounding uses integer arithmetic because a double can fall just below an exact half.
    """
    return f"((20000L * ({numerator}) + {denominator}) DIV nullif(2L * ({denominator}), 0) / 100D)"


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all monetary totals."""
    return f"cast({amount} AS decimal(20, 2))"


def sum_money(amount: str) -> str:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    return cast_money(f"coalesce(sum({amount}), 0)")
