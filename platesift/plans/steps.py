"""Individual pipeline steps, exposed as jobs so that each result can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.functions.instants import age_days, instant
from platesift.model import REVIEW_COLUMNS, REVIEW_KEY
from platesift.operators.masking import mask_text
from platesift.operators.moderation import current_reviews, to_review_view
from platesift.operators.summaries import summarise_restaurants
from platesift.operators.validation import check_reviews, get_valid_reviews
from platesift.operators.versions import latest_version, with_published_ts
from platesift.plans.defaults import REPORTING_POLICY
from platesift.plans.feeds import load_lexicon, load_reviews, validate_feed
from platesift.plans.publishing import restaurant_summary, review_measures
from platesift.policy import Policy
from platesift.runtime import checkpoint, new_workspace
from platesift.sources.lines import export_lines, number_lines, read_lines
from platesift.sources.records import to_review_records, to_summary_records
from platesift.sources.warehouse import Warehouse


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed from text files and return every line, including blanks, with its position."""
    return number_lines(checkpoint(_read_feed_files(spark, data_dir))).select(
        "position", "line"
    )


def arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion order of the valid feed lines, which is used as a tiebreaker."""
    reviews_df = checkpoint(
        get_valid_reviews(_read_feed_files(spark, data_dir)).drop("text")
    )
    return number_lines(reviews_df).select("position", *REVIEW_KEY, "published_at")


def _read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_workspace(spark, 'feed-files')}/feed"
    export_lines(Warehouse(spark, data_dir).feed, path)
    return read_lines(spark, path)


def check_wellformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that do not parse as exactly one strict JSON object."""
    return _get_rejected_lines(spark, data_dir, "malformed")


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines missing any of the five required fields."""
    return _get_rejected_lines(spark, data_dir, "missing_field")


def check_no_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a field that is not defined in the schema."""
    return _get_rejected_lines(spark, data_dir, "extra_field")


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a field of the wrong JSON type."""
    return _get_rejected_lines(spark, data_dir, "wrong_type")


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with an out-of-range ID or rating."""
    return _get_rejected_lines(spark, data_dir, "out_of_range")


def check_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose review text is empty."""
    return _get_rejected_lines(spark, data_dir, "empty_text")


def check_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose publication time is not a valid timestamp in the feed's format."""
    return _get_rejected_lines(spark, data_dir, "bad_timestamp")


def _get_rejected_lines(spark: SparkSession, data_dir: str, reason: str) -> DataFrame:
    checked_df = check_reviews(Warehouse(spark, data_dir).feed)
    return checked_df.filter(F.array_contains("reasons", reason)).select(
        "line_id", "line"
    )


def validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each line as valid or invalid without writing any output."""
    return check_reviews(Warehouse(spark, data_dir).feed).select("line_id", "is_valid")


def write_valid(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Validate the feed and return the lines written to the valid output."""
    return validate_feed(spark, data_dir, workspace).filter("is_valid").select("line")


def write_invalid(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Validate the feed and return the lines written to quarantine."""
    return (
        validate_feed(spark, data_dir, workspace).filter("NOT is_valid").select("line")
    )


def accumulate_reviews(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Append the feed to the history and return the current reviews. The word list is unchanged."""
    history_df = load_reviews(spark, data_dir, workspace)
    return to_review_view(
        current_reviews(history_df, Warehouse(spark, data_dir).words), policy
    )


def accumulate_lexicon(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Add the pending entries to the word list and return each stored row's masked text."""
    words_df = load_lexicon(spark, data_dir, workspace)
    return mask_text(Warehouse(spark, data_dir).reviews, words_df).select("id", "text")


def mask_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's masked text."""
    warehouse = Warehouse(spark, data_dir)
    return mask_text(warehouse.reviews, warehouse.words).select("id", "text")


def mask_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the masks in each stored row's masked text."""
    return review_measures(spark, data_dir).select("id", "mask_count")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the space-separated words in each stored row's masked text."""
    return review_measures(spark, data_dir).select("id", "word_count")


def mask_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of masks to words in each stored row's masked text."""
    return review_measures(spark, data_dir).select("id", "swear_word_ratio")


def review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, in code points, of each stored row's masked text."""
    return review_measures(spark, data_dir).select("id", "review_length")


def flag_outdated(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Flag whether each stored row exceeds the age limit."""
    reviews_df = with_published_ts(Warehouse(spark, data_dir).reviews)
    return reviews_df.select("id", policy.is_outdated().alias("is_outdated"))


def review_age(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Return each stored row's age in whole days."""
    age = age_days(F.col("published_ts"), instant(policy.now))
    return with_published_ts(Warehouse(spark, data_dir).reviews).select(
        "id", age.alias("age_days")
    )


def filter_processed(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Return the current reviews that would be published as processed."""
    return (
        _load_current_reviews(spark, data_dir)
        .filter(policy.is_processed())
        .select(*REVIEW_COLUMNS)
    )


def filter_discarded(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Return the current reviews that would be published as discarded."""
    return (
        _load_current_reviews(spark, data_dir)
        .filter(policy.is_discarded())
        .select(*REVIEW_COLUMNS)
    )


def project_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all current reviews to the output schema."""
    return to_review_records(_load_current_reviews(spark, data_dir))


def _load_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return current_reviews(warehouse.reviews, warehouse.words)


def agg_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each restaurant's current reviews."""
    return _compute_non_text_metrics(spark, data_dir, REPORTING_POLICY, "review_count")


def agg_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating of each restaurant's current reviews."""
    return _compute_non_text_metrics(
        spark, data_dir, REPORTING_POLICY, "average_rating"
    )


def agg_review_age(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Return the maximum, minimum and average age of each restaurant's current reviews."""
    return _compute_non_text_metrics(
        spark, data_dir, policy, "age_oldest", "age_newest", "age_average"
    )


def agg_average_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average masked text length of each restaurant's current reviews."""
    warehouse = Warehouse(spark, data_dir)
    current_df = current_reviews(warehouse.reviews, warehouse.words)
    summary_df = summarise_restaurants(current_df, REPORTING_POLICY)
    return summary_df.select("restaurant_id", "average_review_length")


def write_aggregates(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Publish the summaries and return them in the output schema, with ``reviewAge`` flattened."""
    records_df = to_summary_records(
        restaurant_summary(spark, data_dir, workspace=workspace)
    )
    return records_df.select("*", "reviewAge.*").drop("reviewAge")


def _compute_non_text_metrics(
    spark: SparkSession, data_dir: str, policy: Policy, *metric_cols: str
) -> DataFrame:
    """Compute summary metrics that do not require reading the review text."""
    latest_df = latest_version(Warehouse(spark, data_dir).reviews)
    null_length_df = latest_df.withColumn("review_length", F.lit(None).cast("bigint"))
    return summarise_restaurants(null_length_df, policy).select(
        "restaurant_id", *metric_cols
    )
