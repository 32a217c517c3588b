"""Cluster posts into themes by their feature vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.labels import SEED
from textpulse.runtime import materialize

N_THEMES = 10

# Squared distances to the centroid within this tolerance are floating-point error.
_DISTANCE_EPSILON = 1e-20


def group_into_themes(
    posts: DataFrame, n_themes: int = N_THEMES, max_iter: int = 30
) -> DataFrame:
    """Cluster ``(post_id, features, ...)`` rows with k-means, replacing ``features`` with ``theme`` and ``distance``.

    Themes are numbered from 1 by descending size, with ties broken by lowest post ID. ``distance`` is the squared
    distance to the theme's centroid. Both are null for zero vectors. Fewer than ``n_themes`` themes are returned
    only if there are fewer distinct feature vectors.
    """
    posts = materialize(
        posts.withColumn("is_blank", F.array_max("features") == F.array_min("features"))
    )
    is_zero = F.col("is_blank") & (F.col("features")[0] == 0)
    points = posts.filter(~is_zero).withColumn(
        "point", array_to_vector(F.col("features"))
    )
    if points.isEmpty():
        clustered = points.withColumn("cluster", F.lit(0))
    else:
        kmeans = KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=n_themes,
            maxIter=max_iter,
            seed=SEED,
        )
        clustered = kmeans.fit(points).transform(points)

    assigned, n_found = _add_theme_and_distance(clustered)
    # K-means can leave clusters empty. Reseed each one with the post farthest from its centroid and its duplicates.
    for new_cluster in range(n_found - n_themes, 0):
        outlier = (
            assigned.filter(F.col("distance") > _DISTANCE_EPSILON)
            .orderBy(F.desc("distance"), "post_id")
            .first()
        )
        if outlier is None:
            break
        matches_outlier = F.col("features") == F.lit(outlier["features"])
        clustered = clustered.withColumn(
            "cluster", F.when(matches_outlier, new_cluster).otherwise(F.col("cluster"))
        )
        assigned, _ = _add_theme_and_distance(clustered)
    all_posts = assigned.unionByName(posts.filter(is_zero), allowMissingColumns=True)
    return all_posts.select(
        *posts.drop("features", "is_blank").columns, "theme", "distance"
    )


def _add_theme_and_distance(clustered: DataFrame) -> tuple[DataFrame, int]:
    """Return the clustered posts with ``theme`` and ``distance`` added, and the number of themes."""
    cluster_stats = clustered.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.min("post_id").alias("first"),
        vector_to_array(Summarizer.mean(F.col("point"))).alias("centre"),
    )
    # An unpartitioned window is safe here because there is only one row per theme.
    theme = F.row_number().over(Window.orderBy(F.desc("size"), "first"))
    themes = materialize(
        cluster_stats.select("cluster", "centre", theme.alias("theme"))
    )
    diffs = F.zip_with("features", "centre", lambda value, mean: value - mean)
    distance = F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    return (
        clustered.join(F.broadcast(themes), "cluster").withColumn("distance", distance),
        themes.count(),
    )
