"""Compute the geometric median of each group of points, with a guaranteed error bound.

Groups are split into shards of bounded size. Each shard is solved with Weiszfeld's algorithm, using
the Vardi and Zhang (2000) correction when the centre coincides with a point. A single-shard group
needs no further work. A larger group starts from the weighted mean of its shard medians and is
refined by aggregations over all its points, so no task ever holds an entire skewed group.

Both stages use the same convergence criterion. The unit vectors from the centre to the n points sum
to the negative gradient, and each point at the centre can reduce its norm by one. If the residual
is at most `CONVERGENCE_TOLERANCE * n`, the total distance is within 0.1 percent of the minimum.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendamart.operators.joins import skew_join, union_all
from vendamart.runtime import materialize, materialize_with_metrics

SHARD_POINTS = 8192
CONVERGENCE_TOLERANCE = 3.5e-4
# Points within this fraction of the mean distance are treated as coinciding with the centre.
PROXIMITY_TOLERANCE = 5e-5
MAX_SHARD_STEPS = 1_000_000
MAX_PASSES = 200
# A pass over all points is expensive, so each pass evaluates several step sizes.
WEISZFELD_LENGTHS = (1, 4, 16, 64, 256)
NEWTON_LENGTHS = (1, 0.25)

# Pickle by value so executors can run the shard solver without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_COLUMNS = ("group", "points", "x", "y", "total_distance")


def geometric_medians(points: DataFrame, shard_size: int = SHARD_POINTS) -> DataFrame:
    """Return each group's point count (`points`), median (`x`, `y`) and `total_distance`.

    The input must contain distinct (`group`, `x`, `y`) rows.
    """
    points = materialize(points)
    shard_medians, metrics = materialize_with_metrics(
        _solve_shards(points, shard_size), split=F.count_if(F.col("shards") > 1)
    )
    medians = [shard_medians.filter("shards = 1").select(*_RESULT_COLUMNS)]
    if metrics["split"]:
        medians += _refine_sharded_medians(points, shard_medians.filter("shards > 1"))
    return union_all(medians)


def _solve_shards(points: DataFrame, shard_size: int) -> DataFrame:
    shard_counts = points.groupBy("group").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    key_type = points.schema["group"].dataType.simpleString()
    schema = f"group {key_type}, shards bigint, points bigint, x double, y double, total_distance double"
    return (
        skew_join(points, shard_counts, "group")
        .groupBy("group", "shards", F.pmod(F.xxhash64("x", "y"), "shards"))
        .agg(F.collect_list("x").alias("x"), F.collect_list("y").alias("y"))
        .mapInArrow(_solve_batches, schema)
    )


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["x"].value_lengths().to_numpy().astype(np.int64)
        points = batch["x"].flatten().to_numpy() + 1j * batch["y"].flatten().to_numpy()
        centres, total_distances = _weiszfeld(points, sizes)
        yield pa.record_batch(
            [
                batch["group"],
                batch["shards"],
                sizes,
                centres.real,
                centres.imag,
                total_distances,
            ],
            ["group", "shards", "points", "x", "y", "total_distance"],
        )


def _weiszfeld(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized Weiszfeld iterations over all shards, dropping each once it converges.

    `points` holds complex coordinates in contiguous shards whose lengths are given by `sizes`.
    """
    centres = np.add.reduceat(points, np.cumsum(sizes) - sizes) / sizes
    total_distances = np.zeros(len(sizes))
    offsets = points - np.repeat(centres, sizes)
    active_indices = np.arange(len(sizes))
    for _ in range(MAX_SHARD_STEPS):
        starts = np.cumsum(sizes) - sizes
        distances = np.abs(offsets)
        total_distances[active_indices] = distance_sums = np.add.reduceat(
            distances, starts
        )
        is_off_centre = distances > np.repeat(
            PROXIMITY_TOLERANCE * distance_sums / sizes, sizes
        )
        weights = np.divide(
            1.0, distances, out=np.zeros(len(distances)), where=is_off_centre
        )
        neg_gradient = np.add.reduceat(offsets * weights, starts)
        residual = np.abs(neg_gradient) - np.add.reduceat(
            ~is_off_centre, starts, dtype=np.int64
        )
        is_active = residual > CONVERGENCE_TOLERANCE * sizes
        if not is_active.any():
            return centres, total_distances
        steps = (
            np.sign(neg_gradient[is_active])
            * residual[is_active]
            / np.add.reduceat(weights, starts)[is_active]
        )
        offsets = offsets[np.repeat(is_active, sizes)] - np.repeat(
            steps, sizes[is_active]
        )
        active_indices = active_indices[is_active]
        sizes = sizes[is_active]
        centres[active_indices] += steps
    raise ArithmeticError("A shard's geometric median did not converge")


def _refine_sharded_medians(
    points: DataFrame, shard_medians: DataFrame
) -> list[DataFrame]:
    """Refine multi-shard groups, returning one DataFrame of converged medians per pass."""
    candidates = shard_medians.groupBy("group").agg(
        F.expr("sum(x * points) / sum(points) AS trial_x"),
        F.expr("sum(y * points) / sum(points) AS trial_y"),
        (PROXIMITY_TOLERANCE * F.sum("total_distance") / F.sum("points")).alias("near"),
    )
    converged = F.col("excess") <= CONVERGENCE_TOLERANCE * F.col("points")
    medians = []
    for _ in range(MAX_PASSES):
        best_centres, metrics = materialize_with_metrics(
            _select_best_centres(points, candidates), open=F.count_if(~converged)
        )
        medians.append(best_centres.filter(converged).select(*_RESULT_COLUMNS))
        if not metrics["open"]:
            return medians
        candidates = _propose_candidate_centres(best_centres.filter(~converged))
    raise ArithmeticError("A group's geometric median did not converge")


def _propose_candidate_centres(centres: DataFrame) -> DataFrame:
    """Generate candidate centres from Weiszfeld and Newton steps of several sizes.

    The Weiszfeld step guarantees descent; Newton converges much faster on ill-conditioned problems.
    """
    determinant = "(bend_x * bend_y - twist * twist)"
    scale = "excess / weight / hypot(pull_x, pull_y)"
    steps = [
        *[
            f"{n}D * {scale} * pull_x, {n}D * {scale} * pull_y"
            for n in WEISZFELD_LENGTHS
        ],
        *[
            f"try_divide({n}D * (bend_y * pull_x + twist * pull_y), {determinant}),"
            f" try_divide({n}D * (bend_x * pull_y + twist * pull_x), {determinant})"
            for n in NEWTON_LENGTHS
        ],
    ]
    return (
        centres.selectExpr(
            "*", f"stack({len(steps)}, {', '.join(steps)}) AS (step_x, step_y)"
        )
        .selectExpr("group", "x + step_x AS trial_x", "y + step_y AS trial_y", "near")
        .dropna()
        .distinct()
    )


def _select_best_centres(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each group's candidate with the lowest total distance, and its gradient residual."""
    candidate_stats = (
        skew_join(points, candidates, "group")
        .withColumns({"dx": F.expr("x - trial_x"), "dy": F.expr("y - trial_y")})
        .withColumn("distance", F.expr("sqrt(dx * dx + dy * dy)"))
        .withColumn("weight", F.expr("if(distance > near, 1 / distance, 0D)"))
        .groupBy("group", "trial_x", "trial_y", "near")
        .agg(
            F.count("*").alias("points"),
            F.sum("distance").alias("total_distance"),
            F.sum("weight").alias("weight"),
            F.expr("sum(weight * dx) AS pull_x"),
            F.expr("sum(weight * dy) AS pull_y"),
            F.expr("sum(pow(weight, 3) * dy * dy) AS bend_x"),
            F.expr("sum(pow(weight, 3) * dx * dx) AS bend_y"),
            F.expr("sum(pow(weight, 3) * dx * dy) AS twist"),
            F.expr("count_if(distance <= near) AS at_centre"),
        )
        .withColumnsRenamed({"trial_x": "x", "trial_y": "y"})
        .withColumn("excess", F.expr("hypot(pull_x, pull_y) - at_centre"))
    )
    best_candidate = F.min_by(
        F.struct(*candidate_stats.columns), "total_distance"
    ).alias("best")
    return candidate_stats.groupBy("group").agg(best_candidate).select("best.*")
