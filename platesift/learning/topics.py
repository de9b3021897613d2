"""Topic extraction for low-rated reviews.

A *complaint keyword* is a word that is markedly more common in low-rated reviews than in the rest.
Keywords that occur in similar contexts, such as those describing dishes or waiters, form one topic.
Every occurrence of every keyword contributes: its context words are hashed into a fixed-size
feature vector, and the keywords are clustered with bisecting k-means on the cosine distance between
their mean vectors.
"""

from __future__ import annotations

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.functions.text import extract_words
from platesift.operators.joins import join_lookup
from platesift.operators.lexicon_audit import WordCounts, count_words
from platesift.operators.versions import top_n_per_group
from platesift.runtime import checkpoint

_NUM_FEATURES = 2**10
_CONTEXT_WINDOW = 6
_MIN_COMPLAINTS_PER_WORD = 5
_MIN_RATE_RATIO = 2
_WORDS_PER_LABEL = 6


def get_top_complaint_topics(
    reviews: DataFrame, topics: int = 8, per_restaurant: int = 3, max_rating: float = 4
) -> DataFrame:
    """Return each restaurant's most frequent topics in masked reviews rated ``max_rating`` or less.

    A review counts once for each topic it mentions, or under a null ``topic`` if it mentions none.
    ``review_share`` is relative to the restaurant's low-rated reviews.
    """
    rated = reviews.select("restaurant_id", "rating", "text").dropna()
    is_low_rated = F.col("rating") <= max_rating
    keywords = _select_complaint_keywords(
        count_words(rated, is_low_rated, _MIN_COMPLAINTS_PER_WORD)
    )
    complaint_id = F.monotonically_increasing_id().alias("complaint")
    complaints = checkpoint(
        rated.filter(is_low_rated).select("restaurant_id", complaint_id, "text")
    )
    occurrences = checkpoint(
        join_lookup(_extract_word_contexts(complaints), keywords, ["word"], "left_semi")
    )
    word_topics = checkpoint(_assign_topics(occurrences, topics))

    join_keys = ["restaurant_id", "complaint"]
    complaint_topics = (
        join_lookup(occurrences.select(*join_keys, "word"), word_topics, ["word"])
        .select(*join_keys, "topic")
        .distinct()
    )
    totals = complaints.groupBy("restaurant_id").agg(F.count("*").alias("complaints"))
    topic_counts = (
        complaints.select(join_keys)
        .join(complaint_topics, join_keys, "left")
        .groupBy("restaurant_id", "topic")
        .agg(F.count("*").alias("review_count"))
    )
    order_by = [F.col("topic").isNull(), F.desc("review_count"), "topic"]
    review_share = (F.col("review_count") / F.col("complaints")).alias("review_share")
    return (
        top_n_per_group(topic_counts, ["restaurant_id"], order_by, per_restaurant)
        .join(totals, "restaurant_id")
        .join(F.broadcast(_build_topic_labels(word_topics)), "topic", "left")
        .select(
            "restaurant_id",
            "topic",
            "topic_words",
            "review_count",
            review_share,
            "place",
        )
    )


def _get_stop_words() -> list[str]:
    """Return English stop words, which can correlate with complaints but do not identify a topic."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return sorted({part for word in stop_words for part in word.split("'")})


def _select_complaint_keywords(counts: WordCounts) -> DataFrame:
    low_count = F.col("flagged_count")
    other_count = F.col("review_count") - F.col("flagged_count")
    low_total = float(counts.flagged)
    other_total = float(counts.reviews - counts.flagged)
    overrepresented = counts.by_word.filter(
        low_count * other_total >= other_count * low_total * _MIN_RATE_RATIO
    )
    return overrepresented.select("word").filter(~F.col("word").isin(_get_stop_words()))


def _extract_word_contexts(complaints: DataFrame) -> DataFrame:
    """Return one row per word occurrence, with its context words from the same sentence."""
    window_start = F.greatest(F.col("place") + 1 - _CONTEXT_WINDOW, F.lit(1))
    context = F.slice(
        "words", window_start, F.col("place") + 2 + _CONTEXT_WINDOW - window_start
    )
    return (
        complaints.withColumn("text", F.explode(F.split("text", r"[.!?](?:\s|$)|\n")))
        .withColumn("words", extract_words(F.col("text")))
        .select("*", F.posexplode("words").alias("place", "word"))
        .select(
            "restaurant_id",
            "complaint",
            "word",
            F.array_remove(context, F.col("word")).alias("near"),
        )
    )


def _assign_topics(occurrences: DataFrame, topics: int) -> DataFrame:
    """Cluster the keywords, returning each one's ``topic`` and occurrence count (``uses``)."""
    if occurrences.isEmpty():
        return occurrences.selectExpr("word", "0L AS uses", "0 AS topic")
    context = F.array_except("near", F.lit(_get_stop_words()))
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="near", outputCol="features"
    )
    context_vectors = checkpoint(
        hashing_tf.transform(
            occurrences.withColumn(
                "near", F.when(F.size(context) > 0, context).otherwise(F.lit([""]))
            )
        )
        .groupBy("word")
        .agg(
            Summarizer.mean(F.col("features")).alias("features"),
            F.count("*").alias("uses"),
        )
    )
    kmeans = BisectingKMeans(
        k=topics,
        distanceMeasure="cosine",
        weightCol="uses",
        predictionCol="topic",
        seed=0,
    )
    return kmeans.fit(context_vectors).transform(context_vectors).drop("features")


def _build_topic_labels(word_topics: DataFrame) -> DataFrame:
    """Return one row per topic, labelled with its most frequent words."""
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    top_words = top_n_per_group(
        word_topics, ["topic"], [F.desc("uses"), "word"], _WORDS_PER_LABEL
    )
    return top_words.groupBy("topic").agg(
        F.array_join(ranked_words, ", ").alias("topic_words")
    )
