"""Audit the review history for duplicates, edits, late arrivals and reposts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platesift.functions.instants import DAY, age_days
from platesift.functions.text import digest
from platesift.model import REVIEW_KEY, VERSION_KEY
from platesift.operators.joins import broadcast_if_small
from platesift.operators.moderation import pct_to_ratio, moderate
from platesift.operators.ordered_groups import OrderedGroups, RunningAggregate
from platesift.operators.versions import (
    latest_version,
    build_version_timeline,
    with_published_ts,
)
from platesift.runtime import checkpoint


def classify_arrivals(history: DataFrame) -> DataFrame:
    """Return each row's ``arrival_no`` within its review and its ``arrival_kind``.

    The first row is 'new'. A later row is 'resent' if its timestamp was already seen, an 'edit' if
    its timestamp is the latest so far, and 'stale' otherwise.
    """
    rows = with_published_ts(history).select("id", *VERSION_KEY)
    published_ts = F.col("published_ts")
    running_stats = OrderedGroups(rows, REVIEW_KEY, "id").with_running(
        rows,
        {
            "earlier_rows": RunningAggregate(F.sum, F.lit(1)),
            "latest_before": RunningAggregate(F.max, published_ts),
            "earlier_copies": RunningAggregate(F.sum, F.lit(1), same=("published_ts",)),
        },
    )
    arrival_kind = (
        F.when(F.col("earlier_rows").isNull(), "new")
        .when(F.col("earlier_copies").isNotNull(), "resent")
        .when(published_ts > F.col("latest_before"), "edit")
        .otherwise("stale")
    )
    arrival_no = F.coalesce("earlier_rows", F.lit(0)) + 1
    return running_stats.select(
        "id", arrival_no.alias("arrival_no"), arrival_kind.alias("arrival_kind")
    )


def find_conflicting_duplicates(history: DataFrame) -> DataFrame:
    """Return versions whose duplicates differ in text or rating.

    A null rating counts as a distinct value.
    """
    versions = with_published_ts(history)
    groups = OrderedGroups(versions, VERSION_KEY, "id")
    hashed_rows = versions.select(
        "id", *VERSION_KEY, digest(F.col("text")).alias("digest"), "rating"
    )
    running_stats = groups.with_running(
        groups.gathered(hashed_rows),
        {
            "same_text_before": RunningAggregate(F.sum, F.lit(1), same=("digest",)),
            "same_rating_before": RunningAggregate(F.sum, F.lit(1), same=("rating",)),
        },
    )
    return (
        running_stats.groupBy(*VERSION_KEY)
        .agg(
            F.min("id").alias("kept_id"),
            F.count("*").alias("copies"),
            F.count_if(F.col("same_text_before").isNull()).alias("text_variants"),
            F.count_if(F.col("same_rating_before").isNull()).alias("rating_variants"),
        )
        .filter("text_variants > 1 OR rating_variants > 1")
        .select("kept_id", *REVIEW_KEY, "copies", "text_variants", "rating_variants")
    )


def measure_arrival_lateness(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Measure the delay from publication to ingestion for each run, ignoring resent duplicates.

    A version is *late* if it was published by the start of the previous run, and *future* if it is
    dated after the start of its own run.
    """
    run_starts = runs.withColumn(
        "previous_start", F.lag("started_at").over(Window.orderBy("run_id"))
    )
    published_ts = F.col("published_ts")
    delay_days = age_days(published_ts, F.col("started_at"))
    return (
        with_published_ts(history)
        .groupBy(*VERSION_KEY)
        .agg(F.min_by("run_id", "id").alias("run_id"))
        .join(broadcast_if_small(run_starts), "run_id")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(published_ts > F.col("started_at")).alias("future_count"),
            F.count_if(published_ts <= F.col("previous_start")).alias("late_count"),
            F.max(delay_days).alias("max_delay_days"),
            (F.sum(delay_days) / F.count("*")).alias("average_delay_days"),
        )
    )


def compare_first_and_latest_versions(
    history: DataFrame, words: DataFrame
) -> DataFrame:
    """Compare the first and latest versions of each edited review. Only those two are masked."""
    is_first = F.col("version_no") == 1
    is_latest = F.col("valid_to").isNull()
    first_and_latest = build_version_timeline(history).filter(is_first != is_latest)

    def get_first(value: Column) -> Column:
        return F.max(F.when(is_first, value))

    def get_latest(value: Column) -> Column:
        return F.max(F.when(is_latest, value))

    rating = F.col("rating")
    raw_text = F.col("written")
    return (
        moderate(first_and_latest.withColumn("written", F.col("text")), words)
        .groupBy(*REVIEW_KEY)
        .agg(
            F.max("version_no").alias("version_count"),
            get_first(rating).alias("first_rating"),
            get_latest(rating).alias("latest_rating"),
            (get_first(raw_text) != get_latest(raw_text)).alias("text_changed"),
            get_first(pct_to_ratio()).alias("first_ratio"),
            get_latest(pct_to_ratio()).alias("latest_ratio"),
        )
    )


def find_reposts(history: DataFrame, within_micros: int = DAY) -> DataFrame:
    """Return current reviews that duplicate the restaurant, text and rating of an earlier review.

    The two must be published at most ``within_micros`` apart. Each review is paired only with its
    immediate predecessor, so 1,000 identical posts produce 999 rows.
    """
    content = F.concat_ws(
        ":",
        "restaurant_id",
        F.coalesce(F.col("rating").cast("string"), F.lit("")),
        "text",
    )
    hashed_rows = history.select(
        "id", *REVIEW_KEY, "published_at", digest(content).alias("content")
    )
    post = F.struct(F.unix_micros("published_ts").alias("micros"), "review_id")
    posts = latest_version(hashed_rows).select(
        "restaurant_id", "content", post.alias("post")
    )
    posts = checkpoint(posts)
    return (
        OrderedGroups(posts, ["content"], "post")
        .with_running(posts, {"previous": RunningAggregate(F.max, F.col("post"))})
        .filter(F.col("post.micros") - F.col("previous.micros") <= within_micros)
        .selectExpr(
            "restaurant_id",
            "post.review_id",
            "previous.review_id AS previous_review_id",
        )
    )
