"""Lloyd's k-means with quantile initialization, which bounds the clustering error."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def k_means(
    points: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    sort_key: Callable[[Sequence], Column | float],
    tolerance: float,
) -> DataFrame:
    """Add each point's ``cluster_no`` and ``centre``, the exact centroid of its cluster.

    ``sort_key`` maps a point's features to a number. The initial clusters are equal-frequency
    buckets of that key, and the result is at least as good as them, which MLlib's random
    initialization can't guarantee. Clusters are numbered from 1 by their centroids' sort keys.
    There are fewer than ``num_clusters`` only if there are fewer distinct points.

    Iteration stops when no centroid moves by more than ``tolerance``, so a point's own centroid is
    at most ``2 * tolerance`` farther away than the nearest one. Each iteration is one aggregation
    over ``points``, which should be materialized.
    """
    point = F.array(*features)
    means = [
        F.when(F.min(x) < F.max(x), F.avg(x)).otherwise(F.min(x)) for x in features
    ]
    aggregates = [
        F.array(*means).alias("mean"),
        F.when(F.min(point) != F.max(point), F.max(point)).alias("outermost"),
    ]
    label, centroids = (
        _quantile_bucket(
            points, sort_key([F.col(name) for name in features]), num_clusters
        ),
        [],
    )
    while True:
        stats = sorted(points.groupBy(label.alias("label")).agg(*aggregates).collect())
        new_seeds = [row.outermost for row in stats if row.outermost][
            : num_clusters - len(stats)
        ]
        converged = centroids and all(
            math.dist(r.mean, centroids[r.label]) <= tolerance for r in stats
        )
        if not stats or (converged and not new_seeds):
            break
        centroids = [row.mean for row in stats] + new_seeds
        label = _nearest_centroid(features, centroids)

    cluster_no = F.lit(None).cast("int")
    centroid = F.lit(None).cast("array<double>")
    for rank, row in enumerate(
        sorted(stats, key=lambda row: (sort_key(row.mean), row.mean)), 1
    ):
        cluster_no = F.when(F.col("label") == row.label, rank).otherwise(cluster_no)
        centroid = F.when(F.col("label") == row.label, F.lit(row.mean)).otherwise(
            centroid
        )
    labelled = points.withColumn("label", label)
    return labelled.withColumns({"cluster_no": cluster_no, "centre": centroid}).drop(
        "label"
    )


def _quantile_bucket(points: DataFrame, value: Column, num_buckets: int) -> Column:
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = (
        points.select(F.percentile_approx(value, probabilities)).first()[0] or []
    )
    return sum(((value > boundary).cast("int") for boundary in boundaries), F.lit(0))


def _nearest_centroid(features: Sequence[str], centroids: list[list[float]]) -> Column:
    squared_distance_exprs = [
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(features, centroid)
        )
        for centroid in centroids
    ]
    distances = F.expr(f"array({', '.join(squared_distance_exprs)})")
    return F.array_position(distances, F.array_min(distances)) - 1
