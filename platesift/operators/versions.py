"""Deduplicate resent reviews and resolve edited versions.

In each operation Spark reduces groups before the shuffle, so a review that was sent millions of
times reaches its reduce task as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platesift.functions.instants import parse_feed_timestamp
from platesift.model import REVIEW_KEY, VERSION_KEY
from platesift.operators.ordered_groups import OrderedGroups, RunningAggregate


def with_published_ts(reviews: DataFrame) -> DataFrame:
    """Parse ``published_at`` into a ``published_ts`` timestamp, unless that column exists."""
    if "published_ts" in reviews.columns:
        return reviews
    return reviews.withColumn(
        "published_ts", parse_feed_timestamp(F.col("published_at"))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Groups are reduced before the shuffle for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 rows).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def latest_version(reviews: DataFrame, arrival_col: str = "id") -> DataFrame:
    """Return the latest published version of each review, breaking ties by earliest arrival."""
    return first_per_group(
        with_published_ts(reviews), REVIEW_KEY, F.desc("published_ts"), arrival_col
    )


def dedupe_versions(reviews: DataFrame, arrival_col: str = "id") -> DataFrame:
    """Keep the earliest-arriving row of each version, with its total row count in ``copies``."""
    reviews = with_published_ts(reviews)
    payload = F.struct(*(name for name in reviews.columns if name not in VERSION_KEY))
    return (
        reviews.groupBy(*VERSION_KEY)
        .agg(
            F.min_by(payload, arrival_col).alias("first"), F.count("*").alias("copies")
        )
        .select(*VERSION_KEY, "first.*", "copies")
    )


def build_version_timeline(reviews: DataFrame) -> DataFrame:
    """Apply :func:`dedupe_versions` and add ``version_no`` and ``valid_to``.

    ``valid_to`` is the timestamp of the next version.
    """
    reviews = with_published_ts(reviews)
    groups = OrderedGroups(reviews, REVIEW_KEY, "published_ts")
    timeline = groups.with_running(
        dedupe_versions(groups.gathered(reviews)),
        {
            "version_no": RunningAggregate(F.sum, F.lit(1)),
            "valid_to": RunningAggregate(F.min, F.col("published_ts"), later=True),
        },
    )
    return timeline.withColumn("version_no", F.coalesce("version_no", F.lit(0)) + 1)


def filter_new_or_updated(
    incoming: DataFrame, existing: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the incoming rows that are new or strictly newer than the existing ones.

    Both inputs must have one row per review. ``replaced`` holds the superseded row's
    ``published_ts`` and ``extra_cols``, or is null for a new review.
    """
    replaced = F.struct("published_ts", *extra_cols).alias("replaced")
    existing_versions = existing.select(*REVIEW_KEY, replaced)
    is_newer = F.col("published_ts") > F.col("replaced.published_ts")
    return incoming.join(existing_versions, list(REVIEW_KEY), "left").filter(
        F.coalesce(is_newer, F.lit(True))
    )
