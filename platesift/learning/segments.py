"""K-means clustering of restaurants by review count, rating, review length and review age."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platesift.runtime import checkpoint

_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8
_MAX_FIT_ATTEMPTS = 5


def segment_restaurants(summary_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each rated restaurant's ``segment`` and its ``distance`` from the segment centroid.

    The four features are standardised first. Assignments are deterministic for the same input.
    """
    rated_df = checkpoint(summary_df.filter(F.col("average_rating").isNotNull()))
    row_count, scaled_features = _standardise_features(rated_df)
    if row_count == 0:
        return rated_df.selectExpr("restaurant_id", "0 AS segment", "0D AS distance")

    # K-means initialisation samples by position, so partitioning and order must be deterministic.
    features_df = checkpoint(
        rated_df.repartition(
            max(_MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION), "restaurant_id"
        )
        .sortWithinPartitions("restaurant_id")
        .select(
            "restaurant_id",
            scaled_features.alias("point"),
            array_to_vector(scaled_features).alias("features"),
        )
    )
    clustered_df = _fit_kmeans(features_df, num_segments).transform(features_df)

    centroid = F.array(
        *(F.avg(F.col("point")[index]) for index in range(len(_feature_columns())))
    )
    centroids_df = clustered_df.groupBy("segment").agg(centroid.alias("middle"))
    squared_diffs = F.zip_with(
        "point", "middle", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per segment.
    joined_df = clustered_df.join(F.broadcast(centroids_df), "segment")
    return joined_df.select("restaurant_id", "segment", distance.alias("distance"))


def _feature_columns() -> list[Column]:
    raw_columns = ("average_rating", "average_review_length", "age_average")
    return [F.log("review_count"), *map(F.col, raw_columns)]


def _standardise_features(rated_df: DataFrame) -> tuple[int, Column]:
    """Return the row count and an array column of feature z-scores. Constant features map to 0."""
    stat_exprs = (
        F.struct(F.avg(feature), F.stddev_pop(feature))
        for feature in _feature_columns()
    )
    row_count, *feature_stats = rated_df.agg(F.count("*"), *stat_exprs).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_feature_columns(), feature_stats)
    ]
    return row_count, F.array(*scaled_features)


def _fit_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if distinct points could fill an empty cluster."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments,
            initSteps=num_segments,
            maxIter=100,
            tol=1e-3,
            seed=seed,
            predictionCol="segment",
        )
        model = kmeans.fit(features_df)
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            non_empty_count == num_segments
            or non_empty_count == features_df.select("point").distinct().count()
        ):
            break
    return model
