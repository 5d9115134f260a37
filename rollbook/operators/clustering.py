"""k-means clustering on a few numeric columns, using few passes over the table.

MLlib's `KMeans` does not accept initial centers from Python, so each initialization would take dozens of passes. Here
all initializations share each pass: they are seeded and evaluated together over all rows, then the best is refined.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_STARTS, _TRIAL_PASSES, _MOST_PASSES = 6, 5, 300
# A row within this squared distance is treated as equal to its center.
_ROUNDING_TOLERANCE = 1e-18


def nearest_center(columns: Sequence[str], centers: np.ndarray) -> Column:
    """Return the 1-based index of the row's nearest center, breaking ties by lowest index."""
    return _argmin(
        _squared_distances(columns, _to_array_literal(centers), len(centers))
    )


def fit_kmeans(
    rows: DataFrame,
    columns: Sequence[str],
    row_id: str,
    count: int,
    tolerance: float = 0.002,
) -> np.ndarray:
    """Fit centers for `nearest_center` until at most a `tolerance` fraction of rows is nearer another cluster's mean.

    No cluster is left empty if the data has at least `count` distinct points. Raises `ArithmeticError` if k-means
    does not converge.
    """
    if rows.isEmpty():
        return np.zeros((count, len(columns)))
    prev_centers, centers = None, _select_best_init(
        rows, columns, _init_centers(rows, columns, row_id, count)
    )

    for _ in range(_MOST_PASSES):
        stats = _compute_cluster_stats(rows, columns, centers, prev_centers)
        if sum(cluster.moved for cluster in stats.values()) <= tolerance * sum(
            cluster.size for cluster in stats.values()
        ):
            # `centers` are the means of the clusters defined by `prev_centers`, so those clusters are the converged ones.
            return prev_centers
        empty_clusters = [index for index in range(count) if index not in stats]
        if empty_clusters and any(
            cluster.reach > _ROUNDING_TOLERANCE for cluster in stats.values()
        ):
            prev_centers = None
            assignments = _assign_clusters(rows, columns, centers[None])
            centers[empty_clusters[0]] = (
                assignments.orderBy(F.desc("_distance"), row_id)
                .select(*columns)
                .first()
            )
        else:
            prev_centers = centers
            centers = np.array(
                [
                    stats[index].mean if index in stats else centers[index]
                    for index in range(count)
                ]
            )
    raise ArithmeticError(f"k-means has not settled after {_MOST_PASSES} passes")


def _init_centers(
    rows: DataFrame, columns: Sequence[str], row_id: str, count: int
) -> np.ndarray:
    """Seed each initialization with k-means++ (Arthur and Vassilvitskii, 2007), using one pass per center.

    For weighted sampling, each row draws an exponential variate whose rate is its squared distance to the nearest
    center chosen so far. The row with the smallest variate is selected.
    """
    inits = np.empty((_STARTS, 0, len(columns)))
    for center_index in range(count):
        assignments = _assign_clusters(
            rows,
            columns,
            inits if center_index else np.zeros((_STARTS, 1, len(columns))),
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(row_id, "_start", F.lit(center_index)), 12)
            + 0.5
        ) / 2.0**52
        priority = (F.col("_distance") if center_index else F.lit(1.0)) / -F.log(
            uniform
        )
        sampled = assignments.groupBy("_start").agg(
            *(F.max_by(name, priority) for name in columns)
        )
        inits = np.concatenate(
            [inits, np.array(sorted(sampled.collect()))[:, None, 1:]], axis=1
        )
    return inits


def _select_best_init(
    rows: DataFrame, columns: Sequence[str], inits: np.ndarray
) -> np.ndarray:
    """Return the centers of the initialization with the lowest inertia after a few trial iterations."""
    for _ in range(_TRIAL_PASSES):
        clusters = _assign_clusters(rows, columns, inits).groupBy("_start", "_number")
        inertias = np.zeros(len(inits))
        for init_index, cluster_id, inertia, *mean in clusters.agg(
            F.sum("_distance"), *map(F.avg, columns)
        ).collect():
            inits[init_index, cluster_id - 1] = mean
            inertias[init_index] += inertia
    return inits[inertias.argmin()]


def _compute_cluster_stats(
    rows: DataFrame,
    columns: Sequence[str],
    centers: np.ndarray,
    prev_centers: np.ndarray | None,
) -> dict[int, Row]:
    """Return each non-empty cluster's `size`, `mean`, max squared distance (`reach`) and reassigned count (`moved`)."""
    is_reassigned = (
        F.lit(True)
        if prev_centers is None
        else F.col("_number") != nearest_center(columns, prev_centers)
    )
    assignments = _assign_clusters(rows, columns, centers[None])
    stats = assignments.groupBy("_number").agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, columns)).alias("mean"),
        F.max("_distance").alias("reach"),
        F.count_if(is_reassigned).alias("moved"),
    )
    return {cluster["_number"] - 1: cluster for cluster in stats.collect()}


def _assign_clusters(
    rows: DataFrame, columns: Sequence[str], inits: np.ndarray
) -> DataFrame:
    """Return each row once per initialization (`_start`) with its nearest center (`_number`) and squared `_distance`."""
    exploded = rows.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(_to_array_literal, inits))})) AS (_start, _centers)",
    )
    distances = _squared_distances(columns, "_centers", inits.shape[1])
    nearest = {
        "_number": _argmin(F.col("_distances")),
        "_distance": F.array_min("_distances"),
    }
    return exploded.withColumn("_distances", distances).withColumns(nearest)


def _argmin(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _to_array_literal(centers: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in centers.ravel().tolist())})"


def _squared_distances(columns: Sequence[str], centers: str, count: int) -> Column:
    """Return the squared distance to each of the `count` centers in the flattened SQL array `centers`."""
    offsets = range(0, count * len(columns), len(columns))
    diffs = (
        [f"(`{name}` - {centers}[{i}])" for i, name in enumerate(columns, offset)]
        for offset in offsets
    )
    return F.array(
        *(
            F.expr(" + ".join(f"{diff} * {diff}" for diff in center_diffs))
            for center_diffs in diffs
        )
    )
