"""Cluster link conditions by running k-means on the per-minute indices."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, expr, lit

from skyripple.operators.minutes import deduplicate_minutes
from skyripple.session import checkpoint

FEATURES = ("s4", "sig_phi_l1", "tau", "elev")
PLAUSIBLE_CONDITION = """elev BETWEEN 0 AND 90 AND s4 BETWEEN 0 AND 2 AND sig_phi_l1 BETWEEN 0 AND 2
    AND tau IS NOT NULL"""

Point = Sequence[float]

_SCALED_COLUMNS = [f"z_{name}" for name in FEATURES]
_POINTS_PER_TASK = 250_000
_MIN_TASKS = 8
_MAX_INIT_ATTEMPTS = 20
# Clustering has converged once at most this fraction of rows is closer to another cluster's mean.
_MAX_REASSIGNED_FRACTION = 0.005


def _compute_scaling_stats(df: DataFrame) -> tuple[int, dict[str, list[float]]]:
    """Return the row count and each feature's mean and standard deviation (0 if constant)."""
    stat_exprs = (
        f"array(nvl(avg({name}), 0), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in FEATURES
    )
    n_rows, *feature_stats = df.selectExpr("count(*)", *stat_exprs).first()
    return n_rows, dict(zip(FEATURES, feature_stats))


def _fit_centroids(scaled_df: DataFrame, n_rows: int, k: int, seed: int) -> list[Point]:
    # Initialisation samples by row position, so partition and sort by value for reproducibility.
    n_partitions = max(_MIN_TASKS, math.ceil(n_rows / _POINTS_PER_TASK))
    points_df = checkpoint(
        scaled_df.repartition(n_partitions, *FEATURES)
        .groupBy(*FEATURES, *_SCALED_COLUMNS)
        .count()
        .sortWithinPartitions(*FEATURES)
        .select(array_to_vector(array(*_SCALED_COLUMNS)).alias("features"), "count")
    )
    first_points = points_df.take(k + 1)
    if len(first_points) <= k:
        return [point.features for point in first_points]
    for attempt in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(k=k, seed=seed + attempt, maxIter=300, weightCol="count")
        model = kmeans.setInitMode("random" if attempt else "k-means||").fit(points_df)
        if min(model.summary.clusterSizes) > 0:
            return model.clusterCenters()
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_INIT_ATTEMPTS} starts"
    )


def _distances_sql(points: Sequence[Point]) -> str:
    """Build SQL for the array of Euclidean distances from a row to each point."""
    squared_diffs = (
        [f"pow({z} - {float(x)!r}D, 2)" for z, x in zip(_SCALED_COLUMNS, point)]
        for point in points
    )
    return (
        "array("
        + ", ".join(f"sqrt({' + '.join(terms)})" for terms in squared_diffs)
        + ")"
    )


def _nearest_point_index(points: Sequence[Point]) -> Column:
    """Return the zero-based index of the point nearest to each row."""
    argmin_sql = "array_position(away, array_min(away)) - 1"
    return expr(
        f"int(transform(array({_distances_sql(points)}), away -> {argmin_sql})[0])"
    )


def refine_clusters(
    scaled_df: DataFrame, centroids: Sequence[Point]
) -> tuple[DataFrame, list[Row]]:
    """Assign rows to the nearest centroid and update the centroids until convergence.

    Returns the rows with their centroid index in `centre`, and one (`centre`, `mean`) row per
    cluster, sorted by mean.
    """
    while True:
        assigned_df = scaled_df.withColumn("centre", _nearest_point_index(centroids))
        means_df = assigned_df.groupBy("centre").agg(
            array(*map(avg, _SCALED_COLUMNS)).alias("mean")
        )
        clusters = means_df.orderBy("mean").take(len(centroids))
        centroids = [cluster.mean for cluster in clusters]
        next_assignment = lit([cluster.centre for cluster in clusters])[
            _nearest_point_index(centroids)
        ]
        reassigned_fraction = avg((next_assignment != col("centre")).cast("int"))
        if assigned_df.agg(reassigned_fraction).first()[0] <= _MAX_REASSIGNED_FRACTION:
            return assigned_df, clusters


def cluster_conditions(
    minutes: DataFrame, model_path: str, k: int = 4, seed: int = 0
) -> DataFrame:
    """Return each plausible minute's `cluster` and its `distance` from the cluster mean.

    Features are standardised, and clusters are numbered by ascending mean S4. The scaling
    statistics and cluster means are written to `model_path`, which must not already exist.
    """
    key = ["file_id", "minbin", "prn"]
    valid_df = checkpoint(deduplicate_minutes(minutes, PLAUSIBLE_CONDITION, *FEATURES))
    n_rows, scaling_stats = _compute_scaling_stats(valid_df)
    if not n_rows:
        return valid_df.selectExpr(*key, "0 AS cluster", "0D AS distance")

    scaled_df = valid_df.withColumns(
        {
            f"z_{name}": expr(f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D")
            for name, (mean, stddev) in scaling_stats.items()
        }
    )
    assigned_df, clusters = refine_clusters(
        scaled_df, _fit_centroids(scaled_df, n_rows, k, seed)
    )

    model_rows = [
        {
            "cluster": cluster_id,
            "feature": name,
            "centre": coordinate,
            "mean": mean,
            "stddev": stddev,
        }
        for cluster_id, cluster in enumerate(clusters)
        for coordinate, (name, (mean, stddev)) in zip(
            cluster.mean, scaling_stats.items()
        )
    ]
    model_df = valid_df.sparkSession.createDataFrame(pa.Table.from_pylist(model_rows))
    model_df.coalesce(1).write.parquet(model_path)

    indices_by_s4 = ", ".join(str(cluster.centre) for cluster in clusters)
    cluster_id = expr(f"int(array_position(array({indices_by_s4}), centre)) - 1")
    clustered_df = assigned_df.withColumn("cluster", cluster_id)
    distance_sql = (
        f"{_distances_sql([cluster.mean for cluster in clusters])}[cluster] AS distance"
    )
    return clustered_df.selectExpr(*key, "cluster", distance_sql)
