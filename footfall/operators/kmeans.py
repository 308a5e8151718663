"""Weighted k-means.

MLlib's k-means ignores weights during initialisation. When weights vary widely it wastes centroids
on rare outliers, and its Python API does not accept initial centroids. This implementation samples
several weighted k-means++ initialisations from all points, runs each to convergence and keeps the
one with the lowest cost. A single Spark job performs one iteration for all runs.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.operators.frames import create_local_df

NUM_INITS = 12
# A run has converged once an iteration reduces its cost by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-9

_Centroids = dict[int, list[list[float]]]


def fit_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 0
) -> np.ndarray:
    """Fit up to k centroids, sorted lexicographically, to distinct points with a ``weight`` column."""
    points = points.selectExpr(
        f"CAST(array({', '.join(feature_cols)}) AS array<double>) AS point", "weight"
    )
    active_runs = _init_centroids(points, k, seed)
    if not active_runs[0]:
        return np.zeros((1, len(feature_cols)))

    means = ", ".join(
        f"sum(point[{dim}] * weight) / sum(weight)" for dim in range(len(feature_cols))
    )
    aggregates = named_columns(
        centre=f"array({means})", cost="sum(weight * array_min(distances))"
    )
    nearest_centroid = F.expr("array_position(distances, array_min(distances))")
    costs = dict.fromkeys(active_runs, math.inf)
    converged_runs = []
    while active_runs:
        clusters = (
            _with_distances(points, active_runs)
            .groupBy("start", nearest_centroid)
            .agg(*aggregates)
        )
        previous_costs = costs
        costs = defaultdict(float)
        active_runs = defaultdict(list)
        for run_id, _, centroid, cost in sorted(clusters.collect()):
            active_runs[run_id].append(centroid)
            costs[run_id] += cost
        for run_id, cost in costs.items():
            if cost >= previous_costs[run_id] * (1 - CONVERGENCE_TOLERANCE):
                converged_runs.append(
                    (float(f"{cost:.9g}"), run_id, active_runs.pop(run_id))
                )
    centroids = np.array(min(converged_runs)[-1])
    return centroids[np.lexsort(centroids.round(9).T[::-1])]


def nearest_centroid_expr(feature_cols: Sequence[str], centroids: np.ndarray) -> str:
    """Build a SQL expression for the 0-based index of each row's nearest centroid."""
    distances = ", ".join(
        " + ".join(
            f"pow({feature} - ({coord!r}D), 2)"
            for feature, coord in zip(feature_cols, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    )
    return f"int(array_position(array({distances}), array_min(array({distances})))) - 1"


def _init_centroids(points: DataFrame, k: int, seed: int) -> _Centroids:
    """Initialise the centroids of every run with weighted k-means++.

    Points are sampled in proportion to weight times squared distance to the nearest centroid so
    far, by drawing an exponential variate with that rate for each point and taking the minimum.
    """
    centroids = {run_id: [] for run_id in range(NUM_INITS)}
    for centroid_index in range(k):
        hash_expr = f"xxhash64({seed}L, {centroid_index}, start, point)"
        uniform_expr = f"(shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}"
        sampled_points = (
            _with_distances(points, centroids)
            .selectExpr("*", "weight * coalesce(array_min(distances), 1) AS rate")
            .filter("rate > 0")
            .groupBy("start")
            .agg(F.expr(f"min_by(point, -ln({uniform_expr}) / rate)"))
        )
        for run_id, point in sampled_points.collect():
            centroids[run_id].append(point)
    return centroids


def _with_distances(points: DataFrame, centroids: _Centroids) -> DataFrame:
    """Replicate each point per run (``start``) and add squared ``distances`` to its centroids."""
    centroids_df = create_local_df(
        points.sparkSession, centroids.items(), "start int, own array<array<double>>"
    )
    squared_diffs = "zip_with(point, centre, (a, b) -> (a - b) * (a - b))"
    return (
        points.selectExpr("*", f"explode(sequence(0, {NUM_INITS - 1})) AS start")
        .join(F.broadcast(centroids_df), "start")
        .selectExpr(
            "*",
            f"transform(own, centre -> reduce({squared_diffs}, 0D, (a, b) -> a + b)) distances",
        )
    )
