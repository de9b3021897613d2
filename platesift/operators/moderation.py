"""Derive current reviews, with masked text and moderation metrics, from the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platesift.functions.instants import age_days, instant
from platesift.functions.text import mask_count, mask_ratio_pct, word_count
from platesift.model import REVIEW_COLUMNS, REVIEW_KEY
from platesift.operators.masking import mask_text
from platesift.operators.versions import latest_version, with_published_ts
from platesift.policy import Policy


def pct_to_ratio(pct_column: str = "ratio_pct") -> Column:
    """Convert an integer percentage to the fraction shown to users."""
    return F.col(pct_column) / 100


def with_metrics(masked: DataFrame) -> DataFrame:
    """Add the ``ratio_pct`` and ``review_length`` columns used by the policy and summaries."""
    text = F.col("text")
    return masked.withColumns(
        {
            "ratio_pct": mask_ratio_pct(text),
            "review_length": F.length(text).cast("bigint"),
        }
    )


def moderate(reviews: DataFrame, *word_lists: DataFrame) -> DataFrame:
    """Mask the text of every row and add moderation metrics."""
    return with_metrics(mask_text(reviews, *word_lists))


def current_reviews(history: DataFrame, words: DataFrame) -> DataFrame:
    """Return the latest version of each review, with masked text and moderation metrics.

    Deduplication runs first because masking text costs several times as much as shuffling it.
    """
    return moderate(latest_version(history), words)


def remasked(moderated: DataFrame, new_words: DataFrame) -> DataFrame:
    """Apply new entries to masked reviews and return the changed rows with recomputed metrics."""
    before = moderated.withColumn("_old", F.col("text"))
    after = mask_text(before, new_words)
    # Masking is a no-op for an empty word list, so skip the scan.
    changed = after.limit(0) if after is before else after.filter("text != _old")
    return with_metrics(changed.drop("_old"))


def to_review_view(moderated: DataFrame, policy: Policy) -> DataFrame:
    """Select the SQL view columns: the five review fields, swear word ratio and outdated flag."""
    return moderated.select(
        *REVIEW_COLUMNS,
        pct_to_ratio().alias("swear_word_ratio"),
        policy.is_outdated().alias("is_outdated"),
    )


def compute_row_metrics(
    history: DataFrame, words: DataFrame, policy: Policy
) -> DataFrame:
    """Compute all moderation metrics for every stored row."""
    text = F.col("text")
    return with_published_ts(moderate(history, words)).select(
        "id",
        mask_count(text).alias("mask_count"),
        word_count(text).alias("word_count"),
        pct_to_ratio().alias("swear_word_ratio"),
        "review_length",
        age_days(F.col("published_ts"), instant(policy.now)).alias("age_days"),
        policy.is_outdated().alias("is_outdated"),
    )


def compute_processed_changes(
    history: DataFrame,
    words: DataFrame,
    feed: DataFrame,
    new_words: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Compute how a feed of valid reviews and new entries would change the processed output.

    ``change_type`` is 'added', 'changed' or 'removed'. Removed reviews show their last published
    values. Both sides are already partitioned by review key, so the join needs no extra shuffle.
    """

    def review_struct(name: str) -> Column:
        return F.struct(
            "text", "rating", "published_at", "published_ts", "ratio_pct"
        ).alias(name)

    def processed_struct(name: str) -> Column:
        return F.when(
            policy.is_processed(), F.struct("text", "rating", "published_at")
        ).alias(name)

    current = current_reviews(history, words)
    existing = current.select(
        *REVIEW_KEY, review_struct("held"), processed_struct("before")
    )
    incoming = moderate(latest_version(feed, "line_id"), words).select(
        *REVIEW_KEY, review_struct("sent")
    )
    is_update = F.col("sent.published_ts") > F.col("held.published_ts")
    merged = (
        existing.join(incoming, list(REVIEW_KEY), "full")
        .withColumn(
            "winner", F.coalesce(F.when(is_update, F.col("sent")), "held", "sent")
        )
        .select(*REVIEW_KEY, "before", "winner.*")
    )
    before, after = F.col("before"), F.col("after")
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        moderate(merged, new_words)
        .select(*REVIEW_KEY, before, processed_struct("after"))
        .filter(~before.eqNullSafe(after))
        .withColumn("shown", F.coalesce(after, before))
        .select(*REVIEW_KEY, "shown.*", change.alias("change_type"))
    )
