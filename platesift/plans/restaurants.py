"""Restaurant reports computed from current reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platesift.operators import estimates, ratings
from platesift.operators.moderation import current_reviews
from platesift.operators.versions import latest_version
from platesift.plans.defaults import REPORTING_POLICY
from platesift.policy import Policy
from platesift.sources.warehouse import Warehouse


def top_restaurants(
    spark: SparkSession, data_dir: str, places: int = 100, min_ratings: int = 10
) -> DataFrame:
    """Rank restaurants by mean rating, requiring ``min_ratings`` ratings for a reliable mean.

    Returns the top ``places`` restaurants with their rank (``place``), rating count and mean rating.
    """
    current = latest_version(Warehouse(spark, data_dir).reviews)
    return ratings.get_top_rated(current, places, min_ratings)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of ratings for each restaurant.

    Returns one row per restaurant and non-empty integer bucket (``band``), with its review count,
    share and cumulative share.
    """
    return ratings.compute_rating_histogram(
        latest_version(Warehouse(spark, data_dir).reviews)
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's review count and mean rating by month.

    Returns one row per restaurant and month with at least one review, with metrics for that month
    and for the trailing twelve-month window that includes it.
    """
    return ratings.compute_monthly_trend(
        latest_version(Warehouse(spark, data_dir).reviews)
    )


def moderation_rating_impact(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Measure how excluding discarded reviews would affect each restaurant's rating.

    Returns the mean rating and rank with and without discarded reviews. Tied means get the same
    rank.
    """
    warehouse = Warehouse(spark, data_dir)
    return ratings.measure_moderation_impact(
        current_reviews(warehouse.reviews, warehouse.words), policy
    )


def newest_reviews_per_restaurant(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    places: int = 5,
) -> DataFrame:
    """Select the latest processed reviews for each restaurant's page.

    Returns up to ``places`` masked reviews per restaurant, ranked newest first in ``place``.
    """
    warehouse = Warehouse(spark, data_dir)
    return ratings.get_latest_processed(
        current_reviews(warehouse.reviews, warehouse.words), policy, places
    )


def moderation_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Roll up reviews across all restaurants by month and year, with a grand total ('all').

    Returns the review, restaurant and offensive review counts and mean rating per ``time_span``.
    """
    warehouse = Warehouse(spark, data_dir)
    return ratings.rollup_by_period(
        current_reviews(warehouse.reviews, warehouse.words), policy
    )


def approx_review_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Estimate each restaurant's review length and age quantiles, which are robust to outliers.

    Returns the median and 95th percentile of both. Each is an observed value, with a rank error of
    at most 0.1%.
    """
    warehouse = Warehouse(spark, data_dir)
    return estimates.estimate_review_quantiles(
        current_reviews(warehouse.reviews, warehouse.words), policy
    )
