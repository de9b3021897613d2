"""Jobs that update stored results for a new feed, new words or a later reference time."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.batch.merges import LatestReviews, RestaurantSummaries, merge_outcome
from platesift.batch.runs import publish, read_published_reviews, republish
from platesift.model import REVIEW_COLUMNS, REVIEW_KEY, SUMMARY_METRICS
from platesift.operators.joins import build_key_filter
from platesift.operators.moderation import pct_to_ratio, compute_processed_changes
from platesift.operators.validation import get_valid_reviews
from platesift.plans.defaults import REPORTING_POLICY, report_outputs
from platesift.plans.feeds import load_lexicon, load_reviews
from platesift.policy import Policy
from platesift.runtime import new_workspace
from platesift.sources import files, records
from platesift.sources.store import ReviewStore
from platesift.sources.views import define_views, register_views
from platesift.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_VIEW_SNAPSHOT_QUERY = """
    SELECT :name AS reading, *
    FROM restaurant_summary JOIN (
        SELECT restaurant_id,
               count_if(swear_word_ratio >= review_offensive_pct / 100) AS offensive_count,
               count_if(is_outdated) AS outdated_count
        FROM current_reviews GROUP BY restaurant_id
    ) USING (restaurant_id)"""


def upsert_current_reviews(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build a table of each review's latest version and upsert the feed's valid lines into it.

    Only a strictly later version replaces a stored one. Returns every review, unmasked, with its
    ``outcome``: 'inserted', 'updated' or 'unchanged'.
    """
    workspace = workspace or new_workspace(spark, "latest-reviews")
    warehouse = Warehouse(spark, data_dir)
    latest_reviews = LatestReviews(spark, f"{workspace}/latest_reviews")
    latest_reviews.merge(warehouse.reviews, "history")
    latest_reviews.merge(get_valid_reviews(warehouse.feed), "feed", arrival="line_id")
    return latest_reviews.table.read().select(
        *REVIEW_COLUMNS, merge_outcome("feed").alias("outcome")
    )


def merge_restaurant_summary(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Build the restaurant summary table and incrementally update it from the feed's valid lines.

    The metrics match a full rebuild without rereading any stored text. Returns every
    restaurant with its ``outcome``: 'inserted', 'updated' or 'unchanged'.
    """
    workspace = workspace or new_workspace(spark, "merged-summary")
    warehouse = Warehouse(spark, data_dir)
    summaries = RestaurantSummaries(
        spark, f"{workspace}/summaries", warehouse.words, policy
    )
    summaries.merge(warehouse.reviews, "history")
    summaries.merge(get_valid_reviews(warehouse.feed), "feed", arrival="line_id")
    outcome = merge_outcome("feed").alias("outcome")
    return summaries.table.read().select("restaurant_id", *SUMMARY_METRICS, outcome)


def remask_after_lexicon_update(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Load the pending word list entries and apply them to previously stored, masked reviews.

    Returns the reviews whose text changes, with the new text, the ratio before and after, and
    whether the change makes them offensive.
    """
    workspace = workspace or new_workspace(spark, "remasked-reviews")
    store = Warehouse(spark, data_dir).open_store(f"{workspace}/store")
    store.refresh_current()
    load_lexicon(spark, data_dir, workspace)
    store.refresh_current()

    changed_df = store.current.changed_since(1)
    before_df = store.current.read(version=1).select(
        *REVIEW_KEY, F.col("ratio_pct").alias("old_pct")
    )
    before_df = before_df.transform(build_key_filter(changed_df, REVIEW_KEY))
    return changed_df.join(before_df, list(REVIEW_KEY)).select(
        *REVIEW_KEY,
        "text",
        pct_to_ratio("old_pct").alias("old_ratio"),
        pct_to_ratio().alias("new_ratio"),
        (policy.is_offensive() & ~policy.is_offensive("old_pct")).alias(
            "newly_offensive"
        ),
    )


def processed_output_changes(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Publish the next run's changes to the processed reviews so consumers can avoid a full reload.

    Returns the written records with their ``change_type``: 'added', 'changed' or 'removed'.
    """
    path = f"{workspace or new_workspace(spark, 'output-changes')}/changes"
    warehouse = Warehouse(spark, data_dir)
    changes_df = compute_processed_changes(
        warehouse.reviews,
        warehouse.words,
        get_valid_reviews(warehouse.feed),
        warehouse.waiting_words,
        policy,
    )
    change_records_df = records.to_review_records(changes_df, "change_type")
    files.publish(spark, path, records.json_writer(change_records_df).save)
    return records.from_review_records(spark.read.json(path, change_records_df.schema))


def refresh_outdated_reviews(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
    elapsed: timedelta = timedelta(days=31),
) -> DataFrame:
    """Republish the outputs at a later reference time when no new data has arrived.

    The outputs are first published as of ``policy.now - elapsed``. Returns the reviews that have
    since become outdated, with the ``effect``: 'leaves_processed' for offensive reviews, otherwise
    'joins_discarded'.
    """
    workspace = workspace or new_workspace(spark, "aged-outputs")
    previous_policy = replace(policy, now=policy.now - elapsed)
    outputs, previous_key = report_outputs(spark, workspace, previous_policy)
    store = Warehouse(spark, data_dir).open_store(f"{workspace}/store")
    publish(store.refresh_current(), outputs, previous_key, previous_policy)

    new_key = republish(outputs, previous_key, previous_policy, policy)
    effect = F.when(policy.is_offensive(), "leaves_processed").otherwise(
        "joins_discarded"
    )
    return (
        read_published_reviews(outputs, "discarded", new_key)
        .filter(policy.is_outdated() & ~previous_policy.is_outdated())
        .select(*REVIEW_KEY, "published_at", effect.alias("effect"))
    )


def live_store_views(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
    elapsed: timedelta = timedelta(days=60),
) -> DataFrame:
    """Snapshot a store's SQL views before and after loading pending input, each in a new session.

    The views are defined once, and no run outputs are published. The first snapshot is taken as of
    ``policy.now - elapsed``. Returns each restaurant's summary in both snapshots, labelled by
    ``reading``, with its offensive and outdated review counts.
    """
    workspace = workspace or new_workspace(spark, "live-views")
    store = Warehouse(spark, data_dir).open_store(f"{workspace}/store")
    define_views(store)

    def take_snapshot(name: str, snapshot_policy: Policy) -> DataFrame:
        session = spark.newSession()
        path = f"{workspace}/readings/{name}"
        session.conf.set(_SHUFFLE_PARTITIONS, spark.conf.get(_SHUFFLE_PARTITIONS))
        register_views(ReviewStore(session, store.path), snapshot_policy)
        snapshot_df = session.sql(_VIEW_SNAPSHOT_QUERY, args={"name": name})
        files.publish(spark, path, snapshot_df.write.parquet)
        return spark.read.schema(snapshot_df.schema).parquet(path)

    before_df = take_snapshot("before", replace(policy, now=policy.now - elapsed))
    load_reviews(spark, data_dir, workspace)
    load_lexicon(spark, data_dir, workspace)
    return before_df.union(take_snapshot("after", policy))
