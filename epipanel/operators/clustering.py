"""k-means clustering with converged, non-empty clusters and deterministic cluster IDs."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from epipanel.runtime import materialize, materialize_and_count

MAX_ITERATIONS = 300


def _squared_distance_sql(centre_col: str) -> str:
    return f"aggregate(zip_with(position, {centre_col}, (x, c) -> (x - c) * (x - c)), 0D, (total, step) -> total + step)"


def _matrix_literal(centres: np.ndarray) -> Column:
    return expr(
        "array("
        + ", ".join(
            f"array({', '.join(f'{x!r}D' for x in row)})" for row in centres.tolist()
        )
        + ")"
    )


def _assign_nearest_centre(points_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``nearest``, the index of the closest centre, and ``gap``, the squared distance to it."""
    distances_df = points_df.withColumn("centres", _matrix_literal(centres)).selectExpr(
        *points_df.columns,
        f"transform(centres, centre -> {_squared_distance_sql('centre')}) AS gaps",
    )
    nearest_sql = "int(array_position(gaps, array_min(gaps))) - 1 AS nearest"
    return distances_df.selectExpr(
        *points_df.columns, nearest_sql, "array_min(gaps) AS gap"
    )


def refine_centres(
    points_df: DataFrame, key_col: str, centres: np.ndarray, k: int
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm until convergence, reseeding an empty cluster with the point farthest from its centre."""
    mean_expr = expr(
        "array("
        + ", ".join(f"avg(position[{axis}])" for axis in range(centres.shape[1]))
        + ") AS mean"
    )
    for _ in range(MAX_ITERATIONS):
        clusters = sorted(
            _assign_nearest_centre(points_df, centres)
            .groupBy("nearest")
            .agg(
                mean_expr,
                count("*").alias("size"),
                F.min(key_col).alias("first_key"),
                F.max(struct("gap", "position")).alias("farthest"),
            )
            .collect()
        )
        means = np.array([cluster.mean for cluster in clusters])
        if len(clusters) < k:
            nonempty_centres = centres[[cluster.nearest for cluster in clusters]]
            centres = np.vstack(
                [
                    nonempty_centres,
                    max(cluster.farthest for cluster in clusters).position,
                ]
            )
        elif np.allclose(means, centres, rtol=1e-9, atol=1e-12):
            return centres, clusters
        else:
            centres = means
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} iterations")


def kmeans_clusters(points_df: DataFrame, key_col: str, k: int, seed: int) -> DataFrame:
    """Cluster rows by ``position`` into ``k`` clusters, capped at the number of distinct positions.

    Returns ``key_col``, ``cluster`` (numbered from 1, ordered by each cluster's smallest key), ``cluster_size`` and the
    ``distance`` to the cluster mean. MLlib can leave a cluster empty, so its centres are checked and refined.
    """
    points_df = materialize(points_df.select(key_col, "position"))
    distinct_df, num_distinct = materialize_and_count(
        points_df.groupBy("position").agg(count("*").alias("weight"))
    )
    k = min(k, num_distinct)
    if k <= 1:
        cluster_size = lit(points_df.count()).cast("bigint").alias("cluster_size")
        return points_df.select(
            key_col, lit(1).alias("cluster"), cluster_size, lit(0.0).alias("distance")
        )

    kmeans = KMeans(
        featuresCol="position",
        weightCol="weight",
        k=k,
        seed=seed,
        tol=1e-12,
        maxIter=MAX_ITERATIONS,
    )
    model = kmeans.fit(distinct_df.withColumn("position", array_to_vector("position")))
    centres, clusters = refine_centres(
        points_df, key_col, np.array(model.clusterCenters()), k
    )
    sorted_keys = sorted(cluster.first_key for cluster in clusters)
    nearest = col("nearest")
    cluster_mean = _matrix_literal(np.array([cluster.mean for cluster in clusters]))[
        nearest
    ]
    return (
        _assign_nearest_centre(points_df, centres)
        .withColumn("mean", cluster_mean)
        .select(
            key_col,
            lit([sorted_keys.index(cluster.first_key) + 1 for cluster in clusters])[
                nearest
            ].alias("cluster"),
            lit([cluster.size for cluster in clusters])[nearest]
            .cast("bigint")
            .alias("cluster_size"),
            expr(f"sqrt({_squared_distance_sql('mean')}) AS distance"),
        )
    )
