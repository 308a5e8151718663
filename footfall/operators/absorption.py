"""Absorption probabilities for a Markov chain with any number of states.

A chain is a DataFrame of transitions: ``state``, ``target`` (null for a terminal transition),
``weight``, and ``won``, the part of a terminal transition's weight that ends in success. Every
state must be able to reach a terminal transition.

Plain value iteration needs one iteration per step of the longest path, and a single crawler can
push that into the millions. States on linear paths and in dead ends are therefore eliminated
first, in batches. This is exact Gaussian elimination, and it shortens any linear path or cycle by
a third per iteration. The remaining, densely connected chain is solved with the generalised
conjugate residual (GCR) method, whose iteration count depends on the mixing rate rather than the
absorption rate. Each iteration is one join.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.scratch import materialize, passes

# Below this many states, the iterative solver is faster than another elimination round.
MIN_ELIMINATED_STATES = 16
# Number of search directions stored per state before the solver restarts.
MAX_DIRECTIONS = 100
TOLERANCE = 1e-15


def absorption_probabilities(moves: DataFrame) -> DataFrame:
    """Return the success probability (``chance``) per ``state``; exactly 0 if success is unreachable.

    ``moves`` must hold the transitions of complete paths, so that no state's incoming weight
    exceeds its outgoing weight. It is read several times and should be materialized, with one row
    per state and target.
    """
    chain = _drop_self_loops(moves)
    eliminated_batches = []
    with passes() as checkpoint_chain:
        while True:
            exits = materialize(
                _select_transitions_to_eliminate(chain, seed=len(eliminated_batches)),
                "chain-exits",
            )
            if exits.select("state").distinct().count() < MIN_ELIMINATED_STATES:
                break
            eliminated_batches.append(exits)
            chain = checkpoint_chain(_eliminate_states(chain, exits))
        probabilities = _solve_iteratively(chain)
    with passes() as checkpoint_probabilities:
        for exits in reversed(eliminated_batches):
            probabilities = checkpoint_probabilities(
                probabilities.unionByName(
                    _propagate_probabilities(exits, probabilities)
                )
            )
        return (
            materialize(probabilities, "chain-chances")
            if eliminated_batches
            else probabilities
        )


def solve_dense(
    weights: np.ndarray, totals: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Solve ``totals * p = weights @ p + successes`` for a chain that fits in memory."""
    can_succeed = frontier = successes > 0
    while frontier.any():
        frontier = weights[:, frontier].any(axis=1) & ~can_succeed
        can_succeed = can_succeed | frontier
    coefficients = (
        np.diag(totals[can_succeed]) - weights[np.ix_(can_succeed, can_succeed)]
    )
    probabilities = np.zeros(len(successes))
    probabilities[can_succeed] = np.linalg.solve(coefficients, successes[can_succeed])
    return probabilities.clip(0, 1)


def _drop_self_loops(moves: DataFrame) -> DataFrame:
    """Drop self-loops, which delay absorption but do not change its probabilities."""
    return moves.filter("NOT target <=> state").selectExpr(
        "state", "target", "double(weight) AS weight", "double(won) AS won"
    )


def _select_transitions_to_eliminate(chain: DataFrame, seed: int) -> DataFrame:
    """Return the outgoing transitions of non-adjacent states whose elimination adds no net edges."""
    candidates = (
        chain.selectExpr("stack(2, state, true, target, false) AS (state, is_exit)")
        .filter("state IS NOT NULL")
        .groupBy("state")
        .agg(
            *named_columns(
                new_moves="count_if(is_exit) * count_if(NOT is_exit) - count(*)"
            )
        )
        .filter("new_moves <= 0")
        .selectExpr(
            "state", f"struct(new_moves, xxhash64({seed}, state) AS lot, state) AS turn"
        )
    )
    deferred_states = (
        chain.join(candidates, "state")
        .join(candidates.selectExpr("state AS target", "turn AS target_turn"), "target")
        .selectExpr("greatest(turn, target_turn).state AS state")
    )
    return chain.join(
        candidates.join(deferred_states, "state", "left_anti"), "state", "left_semi"
    )


def _eliminate_states(chain: DataFrame, exits: DataFrame) -> DataFrame:
    """Redistribute each eliminated state's incoming weight proportionally over its ``exits``."""
    total_weight = "sum(weight) OVER (PARTITION BY state)"
    outgoing_shares = exits.selectExpr(
        "state AS via",
        "target AS beyond",
        f"weight / {total_weight} AS share",
        f"won / {total_weight} AS win_share",
    )
    redirected = (
        chain.join(exits, "state", "left_anti")
        .join(outgoing_shares, F.expr("target = via"), "left")
        .selectExpr(
            "state",
            "if(via IS NULL, target, beyond) AS target",
            "weight * coalesce(share, 1) AS weight",
            "coalesce(weight * win_share, won) AS won",
        )
        .groupBy("state", "target")
        .agg(*named_columns(weight="sum(weight)", won="sum(won)"))
    )
    return _drop_self_loops(redirected)


def _propagate_probabilities(
    moves: DataFrame, known: DataFrame, at_end: str = "won"
) -> DataFrame:
    """Compute the weighted mean ``chance`` of each state's transition targets."""
    return (
        moves.join(known.withColumnRenamed("state", "target"), "target", "left")
        .groupBy("state")
        .agg(
            *named_columns(
                chance=f"sum(coalesce(weight * chance, {at_end})) / sum(weight)"
            )
        )
    )


def _solve_iteratively(chain: DataFrame) -> DataFrame:
    """Run restarted GCR until the largest absolute residual is at most ``TOLERANCE``.

    Each iteration takes the residual as a new search direction, orthogonalises it against the
    previous ones, and picks the step size that minimises the residual. With states weighted by
    their outgoing weight the system is positive definite, so every iteration makes progress. Only
    aggregates are collected to the driver.
    """
    empty_history = dict.fromkeys(
        ("directions", "effects"), F.expr("CAST(array() AS array<double>)")
    )
    initial_cols = named_columns(
        total="sum(weight)", estimate="0D", residual="sum(won) / sum(weight)"
    )
    states, num_directions = (
        chain.groupBy("state").agg(*initial_cols).withColumns(empty_history),
        0,
    )
    with passes() as checkpoint_states:
        while True:
            propagated = _propagate_probabilities(
                chain, states.selectExpr("state", "residual AS chance"), at_end="0"
            )
            states = states.join(propagated, "state").withColumn(
                "effect", F.expr("residual - chance")
            )
            states = checkpoint_states(states.drop("chance"))
            inner_products = (
                f"sum(total * effect * effects[{i}])" for i in range(num_directions)
            )
            max_residual, *inner_products = states.selectExpr(
                "max(abs(residual))", *inner_products
            ).first()
            if not max_residual or max_residual <= TOLERANCE:
                probabilities = states.selectExpr(
                    "state", "abs(least(greatest(estimate, 0), 1)) AS chance"
                )
                return materialize(probabilities, "chain-chances")
            states, num_directions = (
                _step_along_residual(states, inner_products),
                (num_directions + 1) % MAX_DIRECTIONS,
            )
            if not num_directions:
                states = states.withColumns(empty_history)


def _step_along_residual(states: DataFrame, inner_products: list[float]) -> DataFrame:
    """Take one GCR step, given the inner products of ``effect`` with the previous ``effects``."""
    coefficients = f"CAST(array({', '.join(f'{product!r}D' for product in inner_products)}) AS array<double>)"

    def subtract_projections(vector_col: str, basis_col: str):
        projections = (
            f"zip_with({basis_col}, {coefficients}, (part, factor) -> part * factor)"
        )
        return F.expr(
            f"aggregate({projections}, {vector_col}, (rest, part) -> rest - part)"
        )

    orthogonal_df = states.withColumns(
        {
            "direction": subtract_projections("residual", "directions"),
            "effect": subtract_projections("effect", "effects"),
        }
    )
    sums = orthogonal_df.selectExpr(
        "sqrt(sum(total * effect * effect))", "sum(total * effect * residual)"
    )
    norm, effect_dot_residual = sums.first()
    return orthogonal_df.selectExpr(
        "state",
        "total",
        f"estimate + direction * ({effect_dot_residual / norm**2!r}D) AS estimate",
        f"residual - effect * ({effect_dot_residual / norm**2!r}D) AS residual",
        f"array_append(directions, direction / {norm!r}D) AS directions",
        f"array_append(effects, effect / {norm!r}D) AS effects",
    )
