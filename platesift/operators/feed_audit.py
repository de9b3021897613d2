"""Report on feed data quality, repair rejected lines and classify the outcome of each line.

A feed here is a table of ``line_id``, ``run_id`` and ``line``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platesift.functions.instants import (
    is_feed_timestamp,
    parse_iso_timestamp,
    format_feed_timestamp,
)
from platesift.functions.json_values import JsonValue
from platesift.functions.schema_document import SchemaDocument
from platesift.model import FEED_FIELDS, REVIEW_KEY, VERSION_KEY
from platesift.operators.joins import build_key_filter, filter_new_keys
from platesift.operators.moderation import moderate
from platesift.operators.validation import REASONS, check_reviews, field, parse_lines
from platesift.operators.versions import first_per_group, with_published_ts
from platesift.policy import Policy
from platesift.runtime import checkpoint

_QUOTED_NUMBER = r'\A"0*(\d+(?:\.\d+)?)"\z'


def summarise_quality_by_run(feed: DataFrame) -> DataFrame:
    """Count failed lines per run and reason (or 'any'), with current and previous failure rates."""
    failure_counts = [
        F.count_if(F.array_contains("reasons", name)).alias(name) for name in REASONS
    ]
    failure_rate = F.col("failed_lines") / F.col("lines")
    by_run = Window.partitionBy("reason").orderBy("run_id")
    return (
        check_reviews(feed)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~F.col("is_valid")).alias("any"),
            *failure_counts,
        )
        .unpivot(["run_id", "lines"], [*REASONS, "any"], "reason", "failed_lines")
        .select(
            "run_id",
            "reason",
            "failed_lines",
            failure_rate.alias("failed_share"),
            F.lag(failure_rate).over(by_run).alias("previous_share"),
        )
    )


def profile_fields(feed: DataFrame) -> DataFrame:
    """Return the line count and first line id for each run, top-level key and JSON type."""
    json_type = F.expr(JsonValue.of("value").type_name()).alias("json_type")
    return (
        parse_lines(feed)
        .select("run_id", "line_id", F.explode("fields").alias("field_name", "value"))
        .groupBy("run_id", "field_name", json_type)
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def repair_rejected(feed: DataFrame) -> DataFrame:
    """Try to repair each invalid line, then revalidate it with the standard checks.

    Unknown keys are dropped, quoted numbers are unquoted, and date-only values and zoned timestamps
    are normalized to UTC. Missing values are never imputed. ``original`` holds the raw line and
    ``line`` the attempted repair.
    """
    members = [
        F.concat(F.lit(f'"{name}":'), _repair_field(name)) for name in FEED_FIELDS
    ]
    repaired_line = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    rejected = check_reviews(feed).filter("NOT is_valid")
    repaired = rejected.withColumns({"original": F.col("line"), "line": repaired_line})
    return check_reviews(repaired.select(*feed.columns, "original")).drop("fields")


def _repair_field(name: str) -> Column:
    """Return the repaired JSON text of a field, or null if the field is absent."""
    raw_json = F.expr(f"to_json({field(name).variant})")
    value = F.col(FEED_FIELDS[name])
    if name == "text":
        return raw_json
    if name == "publishedAt":
        normalized = F.when(
            ~is_feed_timestamp(value), format_feed_timestamp(parse_iso_timestamp(value))
        )
        return F.coalesce(F.concat(F.lit('"'), normalized, F.lit('"')), raw_json)
    return F.regexp_replace(raw_json, _QUOTED_NUMBER, "$1")


def find_lost_reviews(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Return reviews that appear in invalid lines but not in the history or any valid line."""
    only_rejected = (
        check_reviews(feed)
        .filter("restaurant_id > 0 AND review_id > 0")
        .groupBy(*REVIEW_KEY)
        .agg(
            F.count("*").alias("rejected_lines"),
            F.max("line_id").alias("last_line_id"),
            F.bool_or("is_valid").alias("accepted"),
        )
        .filter("NOT accepted")
        .drop("accepted")
    )
    return filter_new_keys(history, checkpoint(only_rejected), REVIEW_KEY)


def classify_line_outcomes(
    feed: DataFrame, history: DataFrame, word_lists: Sequence[DataFrame], policy: Policy
) -> DataFrame:
    """Return each line's outcome (``fate``) after the feed is appended to the history.

    A line is 'invalid', a 'duplicate' of an earlier arrival, 'superseded' by a later version, or
    current. Current lines are 'processed_only', 'discarded_only' or 'processed_and_discarded'.
    """
    moderated = with_published_ts(moderate(check_reviews(feed), *word_lists))
    lines = checkpoint(
        moderated.select("line_id", "run_id", "is_valid", *VERSION_KEY, "ratio_pct")
    )
    versions, current = _get_distinct_and_latest_versions(
        lines.filter("is_valid"), history
    )
    outcome = (
        F.when(~policy.is_discarded(), "processed_only")
        .when(~policy.is_processed(), "discarded_only")
        .otherwise("processed_and_discarded")
    )
    return _resolve_final_outcome(
        lines, versions, current.withColumn("fate", outcome), "run_id"
    )


def classify_replay_outcomes(
    feed: DataFrame, history: DataFrame, schema: SchemaDocument
) -> DataFrame:
    """Return each ``line`` and its outcome (``fate``) after replaying the feed under ``schema``.

    Outcomes match :func:`classify_line_outcomes`, except that a current line is 'updated' if its
    review already exists in the history and 'inserted' otherwise.
    """
    validated = with_published_ts(check_reviews(feed, schema))
    lines = checkpoint(validated.select("line_id", "line", "is_valid", *VERSION_KEY))
    versions, current = _get_distinct_and_latest_versions(
        lines.filter("is_valid").drop("line"), history
    )
    existing = versions.filter("line_id IS NULL").select(
        *REVIEW_KEY, F.lit("updated").alias("fate")
    )
    current = current.join(existing.distinct(), list(REVIEW_KEY), "left").fillna(
        "inserted", ["fate"]
    )
    return lines.select("line_id", "line").join(
        _resolve_final_outcome(lines, versions, current), "line_id"
    )


def _get_distinct_and_latest_versions(
    valid_lines: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the first arrival of each version and the latest version of each review.

    Rows from the history have a null ``line_id``.
    """
    existing = (
        with_published_ts(history)
        .select(*VERSION_KEY)
        .transform(build_key_filter(valid_lines, REVIEW_KEY))
    )
    arrivals = valid_lines.unionByName(existing, allowMissingColumns=True)
    versions = first_per_group(arrivals, VERSION_KEY, F.asc_nulls_first("line_id"))
    return versions, first_per_group(versions, REVIEW_KEY, F.desc("published_ts"))


def _resolve_final_outcome(
    lines: DataFrame, versions: DataFrame, current: DataFrame, *extra_columns: str
) -> DataFrame:
    def tag_outcome(priority: int, rows: DataFrame, outcome: Column) -> DataFrame:
        return rows.select(
            "line_id",
            *extra_columns,
            F.lit(priority).alias("step"),
            outcome.alias("fate"),
        )

    return (
        tag_outcome(
            1, lines, F.when(F.col("is_valid"), "duplicate").otherwise("invalid")
        )
        .union(tag_outcome(2, versions, F.lit("superseded")))
        .union(tag_outcome(3, current, F.col("fate")))
        .filter(F.col("line_id").isNotNull())
        .groupBy("line_id", *extra_columns)
        .agg(F.max_by("fate", "step").alias("fate"))
    )
