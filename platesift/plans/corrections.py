"""Correct stored data: erase reviews, roll back runs, remove words and replay rejected lines."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.batch import corrections, runs
from platesift.functions.schema_document import Schema
from platesift.functions.text import digest
from platesift.model import REVIEW_KEY, SUMMARY_METRICS
from platesift.operators.feed_audit import classify_replay_outcomes
from platesift.operators.joins import build_key_filter
from platesift.operators.moderation import pct_to_ratio
from platesift.plans.defaults import REPORTING_POLICY, output_paths, workspace_outputs
from platesift.plans.runs import run_all_pending
from platesift.policy import Policy
from platesift.runtime import checkpoint, new_workspace
from platesift.schemas import LENIENT_REVIEW_SCHEMA
from platesift.sources import files
from platesift.sources.lines import number_lines, read_lines
from platesift.sources.store import ReviewStore
from platesift.sources.tables import Table
from platesift.sources.warehouse import Warehouse

# Word list entries that mostly produce false positives, such as "dumplings" and "sloppy".
HARMFUL_ENTRIES = ("dump", "slop", "écrôzz", "gutter swill")


def erase_reviews(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Remove the requested reviews from the live history, the archive and all five outputs.

    All pending input is first processed and compacted in a scratch directory, which is deleted once
    the post-erasure store and outputs are written to the workspace. Returns one row per restaurant
    in the history, with its erased review count, its remaining row count in each table and output,
    and its corrected summary, if any.
    """
    workspace = workspace or new_workspace(spark, "erasure")
    warehouse = Warehouse(spark, data_dir)
    store = ReviewStore(spark, f"{workspace}/store")
    outputs = workspace_outputs(spark, workspace)
    counts_before = Table(
        spark, f"{workspace}/before_erasure", "restaurant_id bigint, count bigint"
    )
    if not counts_before.version():
        with files.scratch_folder(spark, workspace) as scratch_dir:
            old_store = warehouse.open_store(f"{scratch_dir}/store")
            old_outputs = run_all_pending(warehouse, scratch_dir, policy).outputs(spark)
            old_store.compact()
            requests = warehouse.erasure_requests
            corrections.erase_reviews(
                requests, old_store, old_outputs, store.path, outputs
            )
            counts_before.replace(
                old_store.reviews.read().groupBy("restaurant_id").count(), "reviews"
            )

    datasets = {
        "live_rows": store.reviews.read(),
        "archived_rows": store.archive.read(),
        "valid_lines": corrections.with_review_key(outputs.read_lines("valid")),
        "invalid_lines": corrections.with_review_key(outputs.read_lines("invalid")),
        "processed_count": outputs.read_reviews("processed"),
        "discarded_count": outputs.read_reviews("discarded"),
    }
    tagged = (
        df.select("restaurant_id", F.lit(name).alias("place"))
        for name, df in datasets.items()
    )
    pivoted = (
        reduce(DataFrame.union, tagged)
        .groupBy("restaurant_id")
        .pivot("place", list(datasets))
    )
    erased_count = (F.col("count") - F.col("live_rows")).alias("erased_reviews")
    return (
        counts_before.read()
        .join(pivoted.count(), "restaurant_id", "left")
        .fillna(0, list(datasets))
        .join(outputs.read_summary(), "restaurant_id", "left")
        .select("restaurant_id", erased_count, *datasets, *SUMMARY_METRICS)
    )


def unmask_after_entry_removal(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
    entries: Sequence[str] = HARMFUL_ENTRIES,
) -> DataFrame:
    """Remove entries from the stored word list and re-mask the stored reviews without them.

    Returns the reviews whose text changed, with the old and new text and ratio, and whether they
    are no longer offensive as a result.
    """
    workspace = workspace or new_workspace(spark, "unmasked-reviews")
    store = Warehouse(spark, data_dir).open_store(f"{workspace}/store")
    store.remove_words(entries)

    changed = store.current.changed_since(1)
    previous = store.current.read(version=1).transform(
        build_key_filter(changed, REVIEW_KEY)
    )
    previous = previous.selectExpr(
        *REVIEW_KEY, "text AS old_text", "ratio_pct AS old_pct"
    )
    return changed.join(previous, list(REVIEW_KEY)).select(
        *REVIEW_KEY,
        "old_text",
        F.col("text").alias("new_text"),
        pct_to_ratio("old_pct").alias("old_ratio"),
        pct_to_ratio().alias("new_ratio"),
        (policy.is_offensive("old_pct") & ~policy.is_offensive()).alias(
            "no_longer_offensive"
        ),
    )


def roll_back_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
    run_id: int = 11,
) -> DataFrame:
    """Roll back an earlier run's reviews and words, keep all later runs, and republish.

    Returns the current state of each affected review, with the ``effect``: 'removed', 'reverted'
    to an earlier version, 'replaced' by a duplicate of the same version, or only 'remasked'.
    """
    workspace = workspace or new_workspace(spark, "withdrawn-run")
    store = Warehouse(spark, data_dir).open_store(f"{workspace}/store")
    store.refresh_current()
    corrections.withdraw_run(
        store, run_id, *output_paths(workspace), policy, compressed=True
    )

    previous_state = F.struct(
        "id", "published_ts", digest(F.col("text")).alias("digest")
    ).alias("was")
    effect = (
        F.when(F.col("id").isNull(), "removed")
        .when(F.col("published_ts") != F.col("was.published_ts"), "reverted")
        .when(F.col("id") != F.col("was.id"), "replaced")
        .when(digest(F.col("text")) != F.col("was.digest"), "remasked")
    )
    return (
        store.current.read(version=1)
        .select(*REVIEW_KEY, previous_state)
        .join(store.current.read(), list(REVIEW_KEY), "left")
        .select(
            *REVIEW_KEY, effect.alias("effect"), "id", "text", "rating", "published_at"
        )
        .filter("effect IS NOT NULL")
    )


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
    schema: Schema = LENIENT_REVIEW_SCHEMA,
) -> DataFrame:
    """Process all pending input, then replay its quarantine a day later with a more lenient schema.

    Returns each replayed ``line`` with its outcome in ``fate``: still 'invalid', a 'duplicate' of a
    stored version, 'superseded' by a later one, or, if it is now current, 'updated' or 'inserted'.
    """
    workspace = workspace or new_workspace(spark, "replayed-quarantine")
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.open_store(f"{workspace}/store")
    initial_run = run_all_pending(warehouse, workspace, policy)

    quarantine_path = initial_run.outputs(spark).path("invalid", initial_run.key)
    schema_path = f"{workspace}/looser_schema.json"
    files.write_text(spark, schema_path, json.dumps(schema, indent=2))
    replay_policy = replace(policy, now=policy.now + timedelta(days=1))
    paths = (quarantine_path, schema_path, None, *output_paths(workspace))
    replay_run = runs.process_reviews(
        spark, *paths, store=store.path, policy=replay_policy, compressed=True
    )

    lines = number_lines(checkpoint(read_lines(spark, quarantine_path)))
    prior_reviews = store.reviews.read().filter(F.col("run_id") < replay_run.run_id)
    feed = lines.selectExpr("position AS line_id", "line")
    return classify_replay_outcomes(
        feed, prior_reviews, runs.read_schema(spark, schema_path)
    ).select("line", "fate")
