"""Rating reports over current reviews.

Reviews are always aggregated first. Windows then run over months, bands or distinct means, so
restaurants with many reviews do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platesift.functions.arithmetic import average_rating
from platesift.functions.instants import utc_month
from platesift.model import REVIEW_COLUMNS
from platesift.operators.joins import broadcast_if_small
from platesift.operators.versions import top_n_per_group
from platesift.policy import Policy
from platesift.runtime import checkpoint


def get_top_rated(current: DataFrame, top_n: int, min_ratings: int) -> DataFrame:
    """Return the top restaurants by mean rating, breaking ties by most ratings, then lowest id."""
    sort_order = (F.desc("average_rating"), F.desc("rated_count"), "restaurant_id")
    rank = F.row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    return (
        current.groupBy("restaurant_id")
        .agg(
            F.count("rating").alias("rated_count"),
            average_rating().alias("average_rating"),
        )
        .filter(F.col("rated_count") >= min_ratings)
        .orderBy(*sort_order)
        .limit(top_n)
        .select("restaurant_id", rank.alias("place"), "rated_count", "average_rating")
    )


def compute_rating_histogram(current: DataFrame) -> DataFrame:
    """Compute each restaurant's floored rating histogram, with per-band and cumulative shares."""
    restaurant_window = Window.partitionBy("restaurant_id")
    total = F.sum("review_count").over(restaurant_window)
    running_total = F.sum("review_count").over(restaurant_window.orderBy("band"))
    return (
        current.filter(F.col("rating").isNotNull())
        .groupBy("restaurant_id", F.floor("rating").cast("int").alias("band"))
        .agg(F.count("*").alias("review_count"))
        .withColumns(
            {
                "band_share": F.col("review_count") / total,
                "cumulative_share": running_total / total,
            }
        )
    )


def compute_monthly_trend(current: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute each restaurant's review count and mean rating per month and per trailing window."""
    month_number = F.year("month_start") * 12 + F.month("month_start")
    window = (
        Window.partitionBy("restaurant_id")
        .orderBy(month_number)
        .rangeBetween(1 - trailing_months, Window.currentRow)
    )
    trailing_average = F.try_divide(
        F.sum("total").over(window), F.sum("rated").over(window)
    )
    return _aggregate_by_month(current).select(
        "restaurant_id",
        "month_start",
        F.col("reviews").alias("review_count"),
        F.try_divide("total", "rated").alias("average_rating"),
        F.sum("reviews").over(window).alias("trailing_count"),
        trailing_average.alias("trailing_average"),
    )


def rollup_by_period(current: DataFrame, policy: Policy) -> DataFrame:
    """Roll up review, restaurant and offensive counts and mean rating by month, year and 'all'."""
    date_str = F.col("month_start").cast("string")
    periods = F.array(
        F.left(date_str, F.lit(7)), F.left(date_str, F.lit(4)), F.lit("all")
    )
    return (
        _aggregate_by_month(
            current, F.count_if(policy.is_offensive()).alias("offensive")
        )
        .withColumn("time_span", F.explode(periods))
        .groupBy("time_span")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.count_distinct("restaurant_id").alias("restaurant_count"),
            F.sum("offensive").alias("offensive_count"),
            F.try_divide(F.sum("total"), F.sum("rated")).alias("average_rating"),
        )
    )


def _aggregate_by_month(current: DataFrame, *extra_aggregates: Column) -> DataFrame:
    month = utc_month(F.col("published_ts")).alias("month_start")
    return current.groupBy("restaurant_id", month).agg(
        F.count("*").alias("reviews"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("total"),
        *extra_aggregates,
    )


def measure_moderation_impact(current: DataFrame, policy: Policy) -> DataFrame:
    """Compute each restaurant's mean rating and rank with and without discarded reviews."""
    means = checkpoint(
        current.withColumn("kept", F.when(~policy.is_discarded(), F.col("rating")))
        .groupBy("restaurant_id")
        .agg(
            average_rating().alias("average_all"),
            average_rating("kept").alias("average_kept"),
        )
    )
    return (
        means.join(_rank_means(means, "average_all", "rank_all"), "average_all", "left")
        .join(_rank_means(means, "average_kept", "rank_kept"), "average_kept", "left")
        .select(*means.columns, "rank_all", "rank_kept")
    )


def _rank_means(means: DataFrame, mean_column: str, rank_column: str) -> DataFrame:
    """Rank the distinct means in descending order.

    Means range from 1 to 10 with two decimal places, so the global window has at most 901 rows.
    """
    running_total = F.sum("count").over(Window.orderBy(F.desc(mean_column)))
    counts = means.filter(F.col(mean_column).isNotNull()).groupBy(mean_column).count()
    return broadcast_if_small(
        counts.select(
            mean_column, (running_total - F.col("count") + 1).alias(rank_column)
        )
    )


def get_latest_processed(current: DataFrame, policy: Policy, top_n: int) -> DataFrame:
    """Return each restaurant's latest processed reviews. Tasks shuffle only their local top N."""
    latest_first = [F.desc("published_ts"), "review_id"]
    latest = top_n_per_group(
        current.filter(policy.is_processed()), ["restaurant_id"], latest_first, top_n
    )
    return latest.select(*REVIEW_COLUMNS, "place")
