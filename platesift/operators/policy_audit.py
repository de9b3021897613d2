"""Audit the moderation policy on current reviews and evaluate alternative limits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platesift.model import REVIEW_KEY
from platesift.operators.joins import broadcast_if_small
from platesift.operators.masking import mask_text
from platesift.operators.moderation import current_reviews, moderate
from platesift.operators.versions import top_n_per_group
from platesift.policy import Policy
from platesift.runtime import checkpoint

_VIOLATION_COUNT_COLUMNS = {
    "clean": "clean_count",
    "offensive": "offensive_only_count",
    "outdated": "outdated_only_count",
    "both": "both_count",
}


def count_violations_by_restaurant(current: DataFrame, policy: Policy) -> DataFrame:
    """Count each restaurant's reviews that are clean, only offensive, only outdated, or both."""
    violation = F.col("faults")
    counts = (
        F.count_if(violation == kind).alias(name)
        for kind, name in _VIOLATION_COUNT_COLUMNS.items()
    )
    return (
        current.withColumn("faults", policy.faults())
        .groupBy("restaurant_id")
        .agg(*counts)
    )


def sweep_limits(
    current: DataFrame,
    policy: Policy,
    thresholds_pct: Sequence[int],
    age_limits: Sequence[int],
) -> DataFrame:
    """Count processed and discarded reviews for each ratio threshold and age limit (in years) pair.

    Reviews are pre-aggregated by restaurant, ratio and age bucket. ``emptied_restaurants`` counts
    restaurants with every review discarded, i.e. with no recent review below the threshold.
    """
    variants = [replace(policy, max_age_years=years) for years in age_limits]
    bucket_counts = checkpoint(
        current.groupBy(
            "restaurant_id",
            F.least("ratio_pct", F.lit(max(thresholds_pct))).alias("ratio_pct"),
            *(
                variant.is_outdated().alias(f"outdated_{variant.max_age_years}")
                for variant in variants
            ),
        ).count()
    )
    limit_structs = [
        F.expr(f"struct({years} AS age_limit_years, outdated_{years} AS outdated)")
        for years in age_limits
    ]
    by_limit = bucket_counts.select(
        "restaurant_id", "ratio_pct", "count", F.inline(F.array(*limit_structs))
    )
    group_keys = ["age_limit_years", "ratio_pct", "outdated"]
    review_counts = by_limit.groupBy(group_keys).agg(F.sum("count").alias("reviews"))
    restaurant_counts = (
        by_limit.groupBy("restaurant_id", "age_limit_years")
        .agg(
            F.min(F.when(~F.col("outdated"), F.col("ratio_pct"))).alias("ratio_pct"),
            F.bool_and("outdated").alias("outdated"),
        )
        .groupBy(group_keys)
        .agg(F.count("*").alias("restaurants"))
    )
    placeholder_rows = current.sparkSession.range(1).select(
        _explode_literals(age_limits, "age_limit_years")
    )

    offensive = F.col("ratio_pct") >= F.col("threshold_pct")
    outdated = F.col("outdated")
    excluded = offensive | outdated if policy.strict else offensive & outdated
    return (
        review_counts.unionByName(restaurant_counts, allowMissingColumns=True)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .select("*", _explode_literals(thresholds_pct, "threshold_pct"))
        .groupBy("threshold_pct", "age_limit_years")
        .agg(
            _sum_if(~excluded, "reviews").alias("processed_count"),
            _sum_if(offensive | outdated, "reviews").alias("discarded_count"),
            _sum_if(offensive | outdated, "restaurants").alias("emptied_restaurants"),
        )
    )


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest ``decided_at`` and ``label`` per row ``id``; ties resolve to offensive."""
    latest_verdict = F.max(F.struct("decided_at", F.col("is_offensive").alias("label")))
    return (
        verdicts.dropna()
        .groupBy(F.col("stored_id").alias("id"))
        .agg(latest_verdict.alias("last"))
        .select("id", "last.*")
    )


def join_verdicts(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join stored rows to their labels from :func:`get_latest_verdicts`."""
    return history.join(broadcast_if_small(checkpoint(labels)), "id")


def score_thresholds(
    history: DataFrame,
    words: DataFrame,
    verdicts: DataFrame,
    thresholds_pct: Sequence[int],
) -> DataFrame:
    """Compute each threshold's confusion matrix, precision and recall from moderator verdicts."""
    labelled = join_verdicts(history, get_latest_verdicts(verdicts))
    bucket_counts = moderate(labelled, words).groupBy("ratio_pct", "label").count()
    placeholder_row = history.sparkSession.range(1).select(F.lit(0).alias("count"))

    flagged = F.col("ratio_pct") >= F.col("threshold_pct")
    offensive = F.col("label")
    true_positives = _sum_if(flagged & offensive, "count")
    return (
        bucket_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .select("*", _explode_literals(thresholds_pct, "threshold_pct"))
        .groupBy("threshold_pct")
        .agg(
            true_positives.alias("true_positives"),
            _sum_if(flagged & ~offensive, "count").alias("false_positives"),
            _sum_if(~flagged & offensive, "count").alias("false_negatives"),
            _sum_if(~flagged & ~offensive, "count").alias("true_negatives"),
            F.try_divide(true_positives, _sum_if(flagged, "count")).alias(
                "flag_precision"
            ),
            F.try_divide(true_positives, _sum_if(offensive, "count")).alias(
                "flag_recall"
            ),
        )
    )


def sample_for_audit(
    history: DataFrame, words: DataFrame, policy: Policy, size: int
) -> DataFrame:
    """Sample up to ``size`` masked current reviews from each :meth:`Policy.faults` stratum.

    Reviews are ranked by a hash of their key, so sampling is deterministic and a review stays in
    the sample until displaced by one with a smaller hash. Text is fetched only for sampled rows.
    """
    stratified = checkpoint(
        current_reviews(history, words).select(
            "id", *REVIEW_KEY, policy.faults().alias("stratum")
        )
    )
    key_hash = F.sha2(F.concat_ws(":", *REVIEW_KEY), 256)
    sizes = stratified.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    sampled_keys = checkpoint(
        top_n_per_group(stratified, ["stratum"], [key_hash], size).join(
            sizes, "stratum"
        )
    )
    sample = history.select("id", "text").join(broadcast_if_small(sampled_keys), "id")
    return mask_text(sample, words).select(
        *REVIEW_KEY, "stratum", "text", "stratum_size"
    )


def _explode_literals(values: Sequence[int], name: str) -> Column:
    return F.explode(F.lit(list(values))).alias(name)


def _sum_if(condition: Column, column: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
