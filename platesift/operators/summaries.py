"""Per-restaurant summary statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platesift.functions.arithmetic import average_rating, truncated_quotient
from platesift.functions.instants import age_days, instant
from platesift.policy import Policy


def summary_aggregates(now: Column) -> list[Column]:
    """Return the summary aggregates for moderated reviews. All support map-side aggregation."""
    age = age_days(F.col("published_ts"), now)
    review_count = F.count("*")
    return [
        review_count.alias("review_count"),
        average_rating().alias("average_rating"),
        truncated_quotient(F.sum("review_length"), review_count).alias(
            "average_review_length"
        ),
        F.max(age).alias("age_oldest"),
        F.min(age).alias("age_newest"),
        truncated_quotient(F.sum(age), review_count).alias("age_average"),
    ]


def summarise_restaurants(current: DataFrame, policy: Policy) -> DataFrame:
    """Compute each restaurant's review count, mean rating, mean masked length and ages in days."""
    if policy.strict:
        current = current.filter(policy.is_processed())
    return current.groupBy("restaurant_id").agg(
        *summary_aggregates(instant(policy.now))
    )
