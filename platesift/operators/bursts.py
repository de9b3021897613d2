"""Detect bursts by sessionizing each restaurant's low ratings.

A session (the ``stretch`` column) has no gap longer than an hour, so rows in the same clock hour
always share a session. Sessionization therefore runs over a restaurant's *hourly buckets*, whose
number is bounded by the time range regardless of the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platesift.functions.arithmetic import floored_quotient
from platesift.functions.instants import HOUR
from platesift.model import REVIEW_KEY
from platesift.operators.joins import join_lookup
from platesift.operators.versions import with_published_ts

_HOUR_KEY = ["restaurant_id", "hour"]


def aggregate_low_ratings_by_hour(reviews: DataFrame, max_rating: float) -> DataFrame:
    """Return the first and last publication time of low ratings per review and clock hour."""
    return (
        with_published_ts(reviews.filter(F.col("rating") <= max_rating))
        .groupBy(*REVIEW_KEY, _epoch_hour("published_ts"))
        .agg(
            F.min("published_ts").alias("first_published"),
            F.max("published_ts").alias("last_published"),
        )
    )


def changed_stretches(low_ratings: DataFrame, new_low_ratings: DataFrame) -> DataFrame:
    """Return the hours of every session with a new low rating, with ``stretch`` as session id."""
    by_hour = Window.partitionBy("restaurant_id").orderBy("hour")
    gap = F.unix_micros("first_published") - F.unix_micros(
        F.lag("last_published").over(by_hour)
    )
    return (
        low_ratings.unionByName(
            new_low_ratings.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(_HOUR_KEY)
        .agg(*_time_range_aggregates(), F.bool_or("is_new").alias("is_new"))
        .withColumn("follows_pause", gap > HOUR)
        .withColumn("stretch", F.count_if("follows_pause").over(by_hour))
        .withColumn(
            "is_new",
            F.max("is_new").over(Window.partitionBy("restaurant_id", "stretch")),
        )
        .filter("is_new")
        .select(*_HOUR_KEY, "stretch")
    )


def recompute_bursts(
    existing_bursts: DataFrame,
    low_ratings: DataFrame,
    sessions: DataFrame,
    min_reviews: int,
) -> DataFrame:
    """Recompute the bursts within the given sessions, leaving other existing bursts unchanged.

    A session is a burst if it has at least ``min_reviews`` distinct reviews.
    """
    recomputed = (
        join_lookup(low_ratings, sessions, _HOUR_KEY)
        .groupBy("restaurant_id", "stretch")
        .agg(
            *_time_range_aggregates(),
            F.count_distinct("review_id").alias("review_count"),
        )
        .filter(F.col("review_count") >= min_reviews)
    )
    unchanged = existing_bursts.select("*", _epoch_hour("first_published")).join(
        sessions, _HOUR_KEY, "anti"
    )
    return recomputed.drop("stretch").unionByName(unchanged.drop("hour"))


def _epoch_hour(timestamp_column: str) -> Column:
    return floored_quotient(F.unix_micros(timestamp_column), HOUR).alias("hour")


def _time_range_aggregates() -> list[Column]:
    return [
        F.min("first_published").alias("first_published"),
        F.max("last_published").alias("last_published"),
    ]
