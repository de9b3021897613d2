"""Word list audits on current reviews: match counts, false positives and candidate words."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platesift.functions.text import MASK, extract_words
from platesift.model import REVIEW_KEY
from platesift.operators.masking import mask_text, with_replacements
from platesift.operators.moderation import pct_to_ratio, with_metrics
from platesift.operators.versions import latest_version
from platesift.policy import Policy
from platesift.runtime import checkpoint


def _get_current_replacements(history: DataFrame, words: DataFrame) -> DataFrame:
    """Return one row per masking replacement in the current reviews."""
    current = with_replacements(latest_version(history), words)
    return current.select(*REVIEW_KEY, "rating", F.inline("replacements"))


def count_hits_by_entry(history: DataFrame, words: DataFrame) -> DataFrame:
    """Count the matches, reviews and restaurants for each word list entry.

    Entries apply in order, so each is matched against text already masked by earlier entries.
    """
    hits = (
        _get_current_replacements(history, words)
        .groupBy("entry_id", "restaurant_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_distinct("review_id").alias("reviews"),
        )
        .groupBy(F.col("entry_id").alias("id"))
        .agg(
            F.sum("matches").alias("match_count"),
            F.sum("reviews").alias("review_count"),
            F.count("*").alias("restaurant_count"),
        )
    )
    return words.select("id", "word").join(hits, "id", "left").fillna(0)


def summarise_masked_forms(history: DataFrame, words: DataFrame) -> DataFrame:
    """Return the match count, review count and mean rating per lower-cased masked word form.

    A high mean rating suggests a false positive: a harmless word with a listed word as its prefix.
    """
    return (
        _get_current_replacements(history, words)
        .groupBy(*REVIEW_KEY, "rating", F.lower("form").alias("word_form"))
        .count()
        .groupBy("word_form")
        .agg(
            F.sum("count").alias("match_count"),
            F.count("*").alias("review_count"),
            F.avg("rating").alias("average_rating"),
        )
    )


def find_asterisk_false_positives(
    history: DataFrame, words: DataFrame, policy: Policy
) -> DataFrame:
    """Return current reviews classified as offensive even though masking leaves them unchanged."""
    # Deduplication needs every row, but only text that contains the mask needs to be shuffled.
    candidate_text = F.when(F.col("text").contains(MASK), F.col("text"))
    current = with_metrics(latest_version(history.withColumn("text", candidate_text)))
    candidates = current.filter(policy.is_offensive()).withColumn(
        "written", F.col("text")
    )
    return (
        mask_text(candidates, words)
        .filter("text = written")
        .select(*REVIEW_KEY, "text", "rating", pct_to_ratio().alias("swear_word_ratio"))
    )


class WordCounts(NamedTuple):
    """Per-word ``review_count`` and ``flagged_count`` in ``by_word``, plus the overall totals."""

    by_word: DataFrame
    reviews: int
    flagged: int


def count_words(reviews: DataFrame, is_flagged: Column, min_flagged: int) -> WordCounts:
    """Count reviews per word, keeping words found in at least ``min_flagged`` flagged reviews."""
    # Add an empty-string sentinel to every review to compute the totals in the same pass.
    tokens = F.array_union(extract_words(F.col("text")), F.array(F.lit("")))
    counts = checkpoint(
        reviews.select(tokens.alias("held"), is_flagged.alias("flagged"))
        .select(F.explode_outer("held").alias("word"), "flagged")
        .groupBy("word")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if("flagged").alias("flagged_count"),
        )
        .filter((F.col("word") == "") | (F.col("flagged_count") >= min_flagged))
    )
    _, *totals = counts.filter("word = ''").first() or ("", 0, 0)
    return WordCounts(counts.filter("word != ''"), *totals)


def find_candidate_words(
    history: DataFrame, words: DataFrame, min_flagged: int = 5, min_lift: int = 3
) -> DataFrame:
    """Find unmasked words over-represented in *flagged* reviews (those changed by masking).

    ``lift`` is the flagged rate of reviews containing the word divided by the overall flagged rate.
    """
    masked = mask_text(
        latest_version(history).withColumn("written", F.col("text")), words
    )
    counts = count_words(masked, F.col("text") != F.col("written"), max(min_flagged, 1))
    observed = F.col("flagged_count").cast("decimal(18, 0)") * counts.reviews
    expected = F.col("review_count").cast("decimal(18, 0)") * counts.flagged
    lift = observed.cast("double") / expected.cast("double")
    return counts.by_word.filter(observed >= expected * min_lift).withColumn(
        "lift", lift
    )
