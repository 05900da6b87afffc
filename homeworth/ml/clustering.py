"""K-means clustering of coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col

from homeworth.ml.stages import FEATURES
from homeworth.ml.training import training_rows
from homeworth.operators.splitting import SEED
from homeworth.sources.tables import create_small_table


def assign_kmeans_clusters(
    df: DataFrame,
    coord_cols: Sequence[str],
    k: int,
    seed: int = SEED,
    max_iter: int = 20,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Assign rows to the nearest centroid, adding ``cluster_id``, ``centre_x``, ``centre_y`` and ``cluster_size``.

    Duplicate coordinates are fitted as one weighted point. The fit converges when no centroid moves by ``tolerance``.
    With at most ``k`` distinct points, each becomes its own cluster, with IDs assigned in coordinate order.
    """
    coord_vector = array_to_vector(array(*coord_cols))
    with training_rows(df.groupBy(*coord_cols).count(), coord_cols) as (
        points_df,
        n_points,
    ):
        if n_points <= k:
            point_clusters_df = _build_cluster_table(
                df.sparkSession,
                [(i, *point) for i, point in enumerate(sorted(points_df.collect()))],
            )
            return df.join(
                point_clusters_df,
                [
                    col(coord_cols[0]) == col("centre_x"),
                    col(coord_cols[1]) == col("centre_y"),
                ],
            )
        kmeans = KMeans(
            k=k,
            seed=seed,
            maxIter=max_iter,
            tol=tolerance,
            weightCol="count",
            predictionCol="cluster_id",
        )
        points_df = points_df.withColumn(FEATURES, coord_vector)
        model = kmeans.fit(points_df)
        cluster_sizes = (
            model.transform(points_df).groupBy("cluster_id").sum("count").collect()
        )
    centroids = model.clusterCenters()
    clusters_df = _build_cluster_table(
        df.sparkSession,
        [
            (cluster_id, *centroids[cluster_id].tolist(), size)
            for cluster_id, size in cluster_sizes
        ],
    )
    return (
        model.transform(df.withColumn(FEATURES, coord_vector))
        .drop(FEATURES)
        .join(clusters_df, "cluster_id")
    )


def _build_cluster_table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build the cluster lookup table, which is broadcast because it has at most ``k`` rows."""
    return broadcast(
        create_small_table(
            spark,
            rows,
            "cluster_id int, centre_x double, centre_y double, cluster_size long",
        )
    )
