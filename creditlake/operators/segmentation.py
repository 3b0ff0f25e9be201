"""Segment rows by k-means clustering on numeric features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
)

from creditlake.functions.columns import nested_literal, quoted


def segment_rows(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 7
) -> DataFrame:
    """Add `segment`, numbered 1 to `k` by ascending mean of the first feature. Features must be finite.

    Features are standardised before clustering. Empty clusters are reseeded with the point farthest from
    its centroid, so there are fewer than `k` segments only if there are fewer than `k` distinct points.
    """
    row_count, *feature_stats = df.agg(count("*"), *map(_moments, features)).first()
    if not row_count:
        return df.withColumn("segment", lit(None).cast("int"))
    z_scores = {
        f"_z_{i}": (col(name) - mean) / stddev if has_variance else lit(0.0)
        for i, (name, (mean, stddev, has_variance)) in enumerate(
            zip(features, feature_stats)
        )
    }
    scaled_df = df.withColumns(z_scores)
    vectors = scaled_df.select(array_to_vector(array(*z_scores)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-2).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assigned_df = _assign_nearest_centroid(scaled_df, list(z_scores), centroids)
        clusters = sorted(
            assigned_df.groupBy("_centre").agg(avg(features[0])).collect(),
            key=lambda row: row[::-1],
        )
        if len(clusters) == k:
            break
        max_distance, farthest_point = assigned_df.agg(
            F.max(struct("_distance", array(*z_scores)))
        ).first()[0]
        if max_distance < 1e-18:
            break
        centroids = [
            *(centroids[cluster_id] for cluster_id, _ in clusters),
            farthest_point,
        ]
    ordered_cluster_ids = nested_literal(
        [cluster_id for cluster_id, _ in clusters], "array<bigint>"
    )
    segment = array_position(ordered_cluster_ids, col("_centre")).cast("int")
    return assigned_df.select(*map(quoted, df.columns), segment.alias("segment"))


def _moments(name: str) -> Column:
    return struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))


def _assign_nearest_centroid(
    df: DataFrame, features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index of each row's nearest centroid (`_centre`) and the squared distance to it (`_distance`)."""
    distances = (
        expr(
            " + ".join(
                f"pow({name} - {x!r}D, 2)" for name, x in zip(features, centroid)
            )
        )
        for centroid in centroids
    )
    return (
        df.withColumn("_distances", array(*distances))
        .withColumn("_distance", array_min("_distances"))
        .withColumn("_centre", array_position("_distances", col("_distance")) - 1)
    )
