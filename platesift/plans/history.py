"""Jobs for deduplicating, versioning and auditing the review history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.functions.instants import parse_feed_timestamp, utc_month
from platesift.model import REVIEW_COLUMNS
from platesift.operators import as_of, estimates, history_audit, versions
from platesift.runtime import new_workspace
from platesift.sources.tables import Table
from platesift.sources.warehouse import Warehouse

_TIMELINE_DDL = (
    "restaurant_id bigint, review_id bigint, version_no bigint, text string, rating double,"
    " valid_from timestamp, valid_to timestamp"
)
_SKETCH_DDL = "run_id bigint, row_count bigint, reviews binary, restaurants binary"


def dedupe_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per review and publication timestamp.

    Keeps the first row to arrive, unmasked, even if later duplicates differ. ``copies`` is the row
    count before deduplication.
    """
    deduped = versions.dedupe_versions(
        Warehouse(spark, data_dir).reviews.drop("run_id")
    )
    return deduped.select("id", *REVIEW_COLUMNS, "copies")


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's most recently published row, unmasked, regardless of arrival order.

    Ties on the publication timestamp are broken by earliest arrival.
    """
    return versions.latest_version(Warehouse(spark, data_dir).reviews).select(
        *REVIEW_COLUMNS, "id"
    )


def review_version_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 table of review versions for point-in-time lookups.

    A version is valid from its publication timestamp, ``valid_from`` (inclusive), until that of the
    next version, ``valid_to`` (exclusive). ``valid_to`` is null for the current version.
    """
    workspace = workspace or new_workspace(spark, "version-history")
    timeline = versions.build_version_timeline(Warehouse(spark, data_dir).reviews)
    table = Table(spark, f"{workspace}/review_versions", _TIMELINE_DDL)
    table.replace(timeline.withColumnRenamed("published_ts", "valid_from"), "timeline")
    return table.read()


def reviews_as_of(
    spark: SparkSession, data_dir: str, moment: datetime | None = None
) -> DataFrame:
    """Resolve the stored point-in-time lookups with an as-of join to the review history.

    Returns each lookup with the matching version's number, unmasked text, rating and validity
    interval, or nulls if no version matches. If ``moment`` is given, returns a snapshot of all
    reviews as of that time instead.
    """
    warehouse = Warehouse(spark, data_dir)
    if moment is not None:
        return as_of.get_reviews_as_of(warehouse.reviews, moment).select(
            *REVIEW_COLUMNS
        )
    return as_of.join_versions_as_of(warehouse.reviews, warehouse.lookups)


def compact_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compact a history store to its current rows, archiving superseded versions.

    Duplicates are dropped. Returns the live, archived and dropped row counts per publication month,
    computed from the written tables.
    """
    workspace = workspace or new_workspace(spark, "compacted-history")
    store = Warehouse(spark, data_dir).open_store(f"{workspace}/store")
    before_compaction = store.reviews.read()
    store.compact()

    def select_month_and_source(df: DataFrame, source: str) -> DataFrame:
        month = utc_month(parse_feed_timestamp(F.col("published_at")))
        return df.select(month.alias("month_start"), F.lit(source).alias("place"))

    original_count, live_count, archived_count = (
        F.count_if(F.col("place") == source) for source in ("before", "live", "archive")
    )
    return (
        select_month_and_source(before_compaction, "before")
        .union(select_month_and_source(store.reviews.read(), "live"))
        .union(select_month_and_source(store.archive.read(), "archive"))
        .groupBy("month_start")
        .agg(
            live_count.alias("live_rows"),
            archived_count.alias("archived_rows"),
            (original_count - live_count - archived_count).alias("dropped_rows"),
        )
    )


def classify_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored row relative to earlier arrivals for the same review.

    Returns its ``arrival_no`` within the review and its ``arrival_kind``: 'new', 'edit', 'resent'
    or 'stale'.
    """
    return history_audit.classify_arrivals(Warehouse(spark, data_dir).reviews)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions with conflicting duplicates, where deduplication would lose content.

    Returns each version with the retained row's id, its row count, and its counts of distinct texts
    and ratings.
    """
    return history_audit.find_conflicting_duplicates(Warehouse(spark, data_dir).reviews)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between publication and ingestion, to assess upstream timeliness.

    Returns, per run, the number of new versions, how many were future-dated or late (published by
    the start of the previous run), and the maximum and mean delay in days.
    """
    warehouse = Warehouse(spark, data_dir)
    return history_audit.measure_arrival_lateness(warehouse.reviews, warehouse.runs)


def review_edit_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how edits change a review's rating, text and offensiveness.

    Returns each review that has multiple versions, with the rating and swear word ratio of its
    first and latest versions, and whether their texts differ.
    """
    warehouse = Warehouse(spark, data_dir)
    return history_audit.compare_first_and_latest_versions(
        warehouse.reviews, warehouse.words
    )


def reposted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews reposted under a new id, which inflate a restaurant's review count.

    Returns each current review published within 24 hours after another with the same restaurant,
    text and rating, along with the previous review's id.
    """
    return history_audit.find_reposts(Warehouse(spark, data_dir).reviews)


def approx_history_growth(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write per-run cardinality sketches and estimate history growth from the sketches alone.

    Returns cumulative totals up to and including each run: the exact row count and approximate
    distinct counts of reviews and restaurants.
    """
    workspace = workspace or new_workspace(spark, "run-sketches")
    sketches = Table(spark, f"{workspace}/run_sketches", _SKETCH_DDL)
    sketches.append(
        estimates.run_sketches(Warehouse(spark, data_dir).reviews), "history"
    )
    return estimates.estimate_history_growth(sketches.read())
