"""Deterministic k-means, independent of row order and partitioning.

Spark's built-in k-means initialization depends on both, and it can leave a cluster empty. This
version samples by hashing the row keys. Only the centroids, which are small, reach the driver.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sunledger.functions.numeric import NotConvergedError

Centroids = list[list[float]]

# Number of initializations (starts), optimized together in the same passes over the points.
N_STARTS = 10
# Converged when at most this fraction of the points would be reassigned.
CONVERGENCE_TOLERANCE = 0.002
MAX_PASSES = 300


@dataclass(frozen=True)
class Clustering:
    """K-means state: ``centres`` assign points to clusters; ``means`` are those clusters' means."""

    centres: Centroids = field(default_factory=list)
    means: Centroids = field(default_factory=list)


def k_means(points: DataFrame, key: list[str], k: int, seed: int = 0) -> DataFrame:
    """Add ``cluster_id`` and the ``distance`` from the ``point`` array to its cluster mean.

    Produces ``k`` non-empty clusters, unless there are fewer than ``k`` distinct points. Cluster IDs
    follow the sort order of the means. ``points`` is scanned once per pass, so checkpoint it.
    """
    starts = _draw_starts(points, key, k, seed)
    best = _run_lloyd(points, starts) if starts[0].means else Clustering()
    cluster_ids = F.lit([sorted(best.means).index(mean) for mean in best.means]).cast(
        "array<int>"
    )
    nearest_idx = _argmin("to_centres")
    return _with_distances(points, [best]).select(
        *points.columns,
        F.get(cluster_ids, nearest_idx).alias("cluster_id"),
        F.sqrt(F.get("to_means", nearest_idx)).alias("distance"),
    )


def _with_distances(points: DataFrame, starts: list[Clustering]) -> DataFrame:
    """Explode points by ``start`` and add the squared distances ``to_centres`` and ``to_means``."""

    def squared_distance(centroid: Column) -> Column:
        diffs = F.zip_with("point", centroid, lambda a, b: a - b)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    states = F.from_json(
        F.lit(json.dumps([asdict(start) for start in starts])),
        "array<struct<centres: array<array<double>>, means: array<array<double>>>>",
    )
    return points.select("*", F.posexplode(states).alias("start", "state")).withColumns(
        {
            "to_centres": F.transform("state.centres", squared_distance),
            "to_means": F.transform("state.means", squared_distance),
        }
    )


def _argmin(distances: str) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _draw_starts(
    points: DataFrame, key: list[str], k: int, seed: int
) -> list[Clustering]:
    """Initialize all starts at once with k-means++, weighting points by squared distance."""
    starts = [Clustering() for _ in range(N_STARTS)]
    row_hash = F.xxhash64(F.lit(seed), "start", F.size("to_means"), *key)
    weight = F.coalesce(F.array_min("to_means"), F.lit(1.0))
    sample = F.min_by(
        "point", F.try_divide(-F.log((F.pmod(row_hash, 2**52) + 1) / 2**52), weight)
    )
    for _ in range(k):
        for start, point in (
            _with_distances(points, starts).groupBy("start").agg(sample).collect()
        ):
            if point is not None:
                starts[start].means.append(point)
    return starts


def _run_lloyd(points: DataFrame, starts: list[Clustering]) -> Clustering:
    """Run Lloyd's algorithm on all starts until the one with the lowest error converges."""
    for _ in range(MAX_PASSES):
        results = _reassign_points(points, starts)
        # Round so that floating-point summation error can't change the best start between runs.
        best = min(results, key=lambda result: float(f"{result.error:.9e}"))
        if best.moved_share <= CONVERGENCE_TOLERANCE:
            return starts[best.start]
        starts = [
            _update_centroids(points, starts[result.start], result.means)
            for result in results
        ]
    raise NotConvergedError(f"K-means still moves points after {MAX_PASSES} passes")


def _reassign_points(points: DataFrame, starts: list[Clustering]) -> list[Row]:
    """Assign each point to its nearest mean and return one row per start with the new means."""
    mean = F.array(
        *[F.avg(F.col("point")[dim]) for dim in range(len(starts[0].means[0]))]
    )
    is_unchanged = F.col("cluster").eqNullSafe(_argmin("to_centres"))
    results = (
        _with_distances(points, starts)
        .withColumn("cluster", _argmin("to_means"))
        .groupBy("start", "cluster")
        .agg(
            mean.alias("mean"),
            F.sum(F.array_min("to_means")).alias("error"),
            F.count("*").alias("size"),
            F.count_if(~is_unchanged).alias("moved"),
        )
        .groupBy("start")
        .agg(
            F.sort_array(F.collect_list(F.struct("cluster", "mean")))["mean"].alias(
                "means"
            ),
            F.sum("error").alias("error"),
            (F.sum("moved") / F.sum("size")).alias("moved_share"),
        )
    )
    return sorted(results.collect(), key=lambda result: result.start)


def _update_centroids(
    points: DataFrame, start: Clustering, means: Centroids
) -> Clustering:
    """Return the next state of a start, reinitializing each empty cluster at the farthest point."""
    if len(means) == len(start.means):
        return Clustering(start.means, means)
    reseeded = Clustering(means=means)
    farthest = F.max_by("point", F.struct(F.array_min("to_means"), "point"))
    while len(reseeded.means) < len(start.means):
        reseeded.means.append(
            _with_distances(points, [reseeded]).agg(farthest).first()[0]
        )
    return reseeded
