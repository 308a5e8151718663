"""Learn ordered threshold rules by sequential covering with reduced-error pruning.

This is the grow-and-prune loop of IREP (Fürnkranz and Widmer, 1994): grow one conjunction on two
thirds of the examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

Statistics = Mapping[str, np.ndarray]

MAX_CONDITIONS = 4
# A rule must reject at least this many more bad examples than good ones.
MIN_SURPLUS = 3


class Condition(NamedTuple):
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics) -> np.ndarray:
        """Return a boolean mask of the examples that satisfy the condition."""
        return (statistics[self.statistic] > self.threshold) == self.above

    def sql(self) -> str:
        """Return the condition as a Spark SQL predicate."""
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


def learn_rules(statistics: Statistics, is_bad: np.ndarray) -> list[str]:
    """Learn SQL predicates that match bad examples, fitting each to the examples not yet covered.

    The examples must be in random order. Return no rules if there are too few bad or good examples.
    """
    rules = []
    remaining = np.ones(len(is_bad), bool)
    while (remaining & is_bad).any() and (remaining & ~is_bad).any():
        # Stratified split: hold out every third example of each class for pruning.
        ranks = np.where(
            is_bad, np.cumsum(remaining & is_bad), np.cumsum(remaining & ~is_bad)
        )
        holdout = remaining & (ranks % 3 == 0)
        unpruned_rule = _grow_rule(statistics, is_bad, remaining & ~holdout)
        rule = _prune_rule(unpruned_rule, statistics, is_bad, holdout)
        covered = remaining & _coverage_mask(rule, statistics)
        if (
            not rule
            or np.sum(covered & is_bad) - np.sum(covered & ~is_bad) < MIN_SURPLUS
        ):
            break
        rules.append(" AND ".join(condition.sql() for condition in rule))
        remaining &= ~covered
    return rules


def _coverage_mask(rule: Sequence[Condition], statistics: Statistics) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(statistics) for condition in rule])


def _grow_rule(
    statistics: Statistics, is_bad: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until the rule covers no good examples or stops improving."""
    rule = []
    while len(rule) < MAX_CONDITIONS and (covered & ~is_bad).any():
        candidates = [
            candidate
            for name, values in statistics.items()
            for candidate in _find_best_splits(name, values[covered], is_bad[covered])
        ]
        if not candidates or max(candidates)[0] <= 0:
            break
        rule.append(max(candidates)[-1])
        covered = covered & rule[-1].holds(statistics)
    return rule


def _find_best_splits(name: str, values: np.ndarray, is_bad: np.ndarray):
    """Yield (FOIL gain, margin, condition) for a statistic's best split in each direction."""
    unique_values, codes = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    bad_below = np.cumsum(np.bincount(codes, is_bad))[:-1]
    n_below = np.cumsum(np.bincount(codes))[:-1]
    sides = {
        False: (bad_below, n_below),
        True: (is_bad.sum() - bad_below, len(is_bad) - n_below),
    }
    for above, (true_positives, n_covered) in sides.items():
        gains = true_positives * np.log(
            np.maximum(true_positives, 1) / n_covered / is_bad.mean()
        )
        best_split = int(gains.argmax())
        low = float(unique_values[best_split])
        high = float(unique_values[best_split + 1])
        # Break ties on gain by margin, since the widest margin is most likely to generalise.
        yield gains[best_split], (high - low) / values.std(), Condition(
            name, above, _round_between(low, high)
        )


def _round_between(low: float, high: float) -> float:
    """Return a readable threshold near the midpoint, using the fewest significant digits."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 8)


def _prune_rule(
    rule: list[Condition],
    statistics: Statistics,
    is_bad: np.ndarray,
    holdout: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of the rule with the best score on the holdout set."""

    def score_prefix(length: int) -> int:
        covered = holdout & _coverage_mask(rule[:length], statistics)
        return np.sum(covered & is_bad) - np.sum(covered & ~is_bad)

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
