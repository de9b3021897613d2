"""Approximate metrics with known error bounds, for cases where exact results are expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platesift.functions.instants import age_days, instant
from platesift.model import REVIEW_KEY, VERSION_KEY
from platesift.operators.moderation import moderate
from platesift.operators.versions import latest_version, with_published_ts
from platesift.policy import Policy

# 2^14 registers: about 16 kB per sketch and a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def run_sketches(history: DataFrame) -> DataFrame:
    """Return each run's row count and HyperLogLog sketches of its reviews and restaurants."""
    return history.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*REVIEW_KEY), _SKETCH_SIZE_LOG2).alias("reviews"),
        F.hll_sketch_agg("restaurant_id", _SKETCH_SIZE_LOG2).alias("restaurants"),
    )


def estimate_history_growth(sketches: DataFrame) -> DataFrame:
    """Return cumulative row counts and approximate distinct reviews and restaurants by run."""
    cumulative_window = Window.orderBy("run_id")
    distinct_counts = (
        F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
            f"approx_{name}"
        )
        for name in ("reviews", "restaurants")
    )
    stored_rows = F.sum("row_count").over(cumulative_window).alias("stored_rows")
    return sketches.select("run_id", stored_rows, *distinct_counts)


def estimate_review_quantiles(current_reviews: DataFrame, policy: Policy) -> DataFrame:
    """Estimate each restaurant's median and 95th percentile of masked length and age in days."""
    age = age_days(F.col("published_ts"), instant(policy.now))
    return (
        current_reviews.groupBy("restaurant_id")
        .agg(
            F.count("*").alias("review_count"),
            F.percentile_approx("review_length", [0.5, 0.95], _QUANTILE_ACCURACY).alias(
                "length"
            ),
            F.percentile_approx(age, [0.5, 0.95], _QUANTILE_ACCURACY).alias("age"),
        )
        .selectExpr(
            "restaurant_id",
            "review_count",
            "length[0] AS length_p50",
            "length[1] AS length_p95",
            "age[0] AS age_p50",
            "age[1] AS age_p95",
        )
    )


def estimate_lexicon_impact(
    history: DataFrame,
    words: DataFrame,
    new_words: DataFrame,
    policy: Policy,
    fraction: float = 1.0,
) -> DataFrame:
    """Return the shares of reviews changed by ``new_words``, and offensive before and after.

    Texts are moderated during the scan, so only three flags per row are shuffled. The shares are
    exact unless ``fraction`` is below 1, in which case only that fraction of reviews is masked.
    Reviews are sampled by a hash of their key, with all their versions. With a million sampled
    reviews, the probability of a share being off by 0.003 is 1 in 30 million. The review count is
    always exact.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    is_sampled = F.xxhash64(*REVIEW_KEY) <= max(int(2**64 * fraction) - 1, 0) - 2**63
    reviews = with_published_ts(history).withColumn(
        "text", F.when(is_sampled, F.col("text"))
    )
    baseline = moderate(reviews, words).selectExpr(
        "id", *VERSION_KEY, "text", "text AS old_text", "ratio_pct AS old_ratio_pct"
    )
    conditions = {
        "changed_share": F.col("text") != F.col("old_text"),
        "offensive_share_before": policy.is_offensive("old_ratio_pct"),
        "offensive_share_after": policy.is_offensive(),
    }
    flags = (
        F.when(is_sampled, condition).alias(name)
        for name, condition in conditions.items()
    )
    return latest_version(
        moderate(baseline, new_words).select("id", *VERSION_KEY, *flags)
    ).agg(
        F.count("*").alias("review_count"),
        *(F.avg(F.col(name).cast("int")).alias(name) for name in conditions),
    )
