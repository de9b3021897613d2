"""End-to-end pipeline jobs that export the pending feed and word list as text and process them."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.batch import runs
from platesift.functions.instants import from_micros
from platesift.functions.text import mask_count
from platesift.operators.columns import to_array_literal
from platesift.plans.defaults import REPORTING_POLICY, output_paths, workspace_outputs
from platesift.policy import Policy
from platesift.runtime import run_in_parallel, iter_rows_paginated, new_workspace
from platesift.schemas import REVIEW_SCHEMA
from platesift.sources import files
from platesift.sources.lines import export_lines
from platesift.sources.outputs import DATASETS, Outputs, RunKey
from platesift.sources.run_log import Run
from platesift.sources.warehouse import Warehouse

_ROUTES = ("processed", "discarded")


def process_reviews(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Run the pipeline once on all pending input, starting from an empty store.

    Returns each restaurant's published summary, with its record counts in the processed and
    discarded outputs.
    """
    workspace = workspace or new_workspace(spark, "first-run")
    return read_published_metrics(
        spark, run_all_pending(Warehouse(spark, data_dir), workspace, policy)
    )


def write_run_outputs(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Run the pipeline once on an empty store and report the outputs it writes.

    Returns the line count and run timestamp for each of the five output datasets.
    """
    workspace = workspace or new_workspace(spark, "first-run")
    run = run_all_pending(Warehouse(spark, data_dir), workspace, policy)
    count_dfs = (
        run.outputs(spark)
        .read_lines(dataset, run.key)
        .agg(F.lit(dataset).alias("dataset"), F.count("*").alias("line_count"))
        for dataset in DATASETS
    )
    return reduce(DataFrame.union, count_dfs).withColumn(
        "run_stamp", F.lit(run.key.stamp)
    )


def process_reviews_with_history(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Append all pending input to the stored reviews and words, then publish the full dataset.

    Late-arriving edits replace stored reviews, and new word list entries also mask existing text.
    Returns every published review with its ``dataset``, 'processed' or 'discarded'; a review with
    exactly one policy violation appears in both.
    """
    workspace = workspace or new_workspace(spark, "later-run")
    warehouse = Warehouse(spark, data_dir)
    warehouse.open_store(f"{workspace}/store")
    run = run_all_pending(warehouse, workspace, policy)
    processed_df, discarded_df = (
        run.outputs(spark)
        .read_reviews(route, run.key)
        .select(F.lit(route).alias("dataset"), "*")
        for route in _ROUTES
    )
    return processed_df.union(discarded_df)


def process_runs_in_sequence(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Backfill pending runs in order, each with its own feed, words, reference time and outputs.

    All runs share one store. Returns one row per run, computed from the outputs after the last run
    finishes: valid and invalid line counts, processed, discarded and restaurant record counts, and
    the number of masks in the processed text.
    """
    workspace = workspace or new_workspace(spark, "waiting-runs")
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.open_store(f"{workspace}/store")
    input_run_ids_df = (
        warehouse.feed.select("run_id")
        .union(warehouse.word_lines.select("run_id"))
        .distinct()
    )
    pending_runs_df = warehouse.runs.join(input_run_ids_df, "run_id").select(
        "run_id", F.unix_micros("started_at")
    )

    completed_keys = []
    for run_id, started_at_micros in iter_rows_paginated(pending_runs_df, "run_id"):
        run_filter = F.col("run_id") == run_id
        feed_df = warehouse.feed.filter(run_filter)
        word_lines_df = warehouse.word_lines.filter(run_filter)
        input_paths = _export_run_inputs(
            feed_df, word_lines_df, f"{workspace}/run_{run_id}"
        )
        run = runs.process_reviews(
            spark,
            *input_paths,
            *output_paths(workspace),
            store=store.path,
            policy=replace(policy, now=from_micros(started_at_micros)),
            name=f"run_{run_id}",
            run_id=run_id,
            compressed=True,
        )
        completed_keys.append(run.key)
    return _count_records_by_run(workspace_outputs(spark, workspace), completed_keys)


def resume_interrupted_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Stop a run after its feed is loaded, resume it from storage, then resubmit it.

    Returns each restaurant's published summary and stored row count.
    """
    workspace = workspace or new_workspace(spark, "resumed-run")
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.open_store(f"{workspace}/store")
    paths = (
        *_export_run_inputs(warehouse.feed, warehouse.word_lines, workspace),
        *output_paths(workspace),
    )
    run_options = {"store": store.path, "policy": policy, "compressed": True}

    interrupted_run = runs.process_reviews(spark, *paths, **run_options, load_only=True)
    runs.resume_run(spark, store.path, interrupted_run.name)
    run = runs.process_reviews(spark, *paths, **run_options)

    row_counts_df = (
        store.reviews.read()
        .groupBy("restaurant_id")
        .agg(F.count("*").alias("stored_rows"))
    )
    return run.outputs(spark).read_summary(run.key).join(row_counts_df, "restaurant_id")


def read_published_metrics(spark: SparkSession, run: Run) -> DataFrame:
    """Read a run's restaurant summaries and add the processed and discarded record counts."""
    outputs = run.outputs(spark)
    metrics_df = outputs.read_summary(run.key)
    for route in _ROUTES:
        grouped_reviews = outputs.read_reviews(route, run.key).groupBy("restaurant_id")
        counts_df = grouped_reviews.agg(F.count("*").alias(f"{route}_count"))
        metrics_df = metrics_df.join(counts_df, "restaurant_id", "left")
    return metrics_df.fillna(0, [f"{route}_count" for route in _ROUTES])


def run_all_pending(warehouse: Warehouse, workspace: str, policy: Policy) -> Run:
    """Process all pending feed lines and words in a single run against the workspace's store."""
    paths = (
        *_export_run_inputs(warehouse.feed, warehouse.word_lines, workspace),
        *output_paths(workspace),
    )
    store_path = f"{workspace}/store"
    return runs.process_reviews(
        warehouse.spark, *paths, store=store_path, policy=policy, compressed=True
    )


def _export_run_inputs(
    feed_df: DataFrame, word_lines_df: DataFrame, run_dir: str
) -> tuple[str, str, str]:
    """Write a run's three inputs and return the feed, schema and word list paths."""
    feed_path, schema_path, words_path = (
        f"{run_dir}/input/{name}" for name in ("feed", "schema.json", "words")
    )
    spark = feed_df.sparkSession
    files.write_text(spark, schema_path, json.dumps(REVIEW_SCHEMA, indent=2))
    run_in_parallel(
        spark,
        lambda: export_lines(feed_df, feed_path, compressed=True),
        lambda: export_lines(word_lines_df, words_path),
    )
    return feed_path, schema_path, words_path


def _count_records_by_run(outputs: Outputs, run_keys: list[RunKey]) -> DataFrame:
    def count_by_run(df: DataFrame, count_col: str, *extra_aggs: Column) -> DataFrame:
        return df.groupBy("run_id").agg(F.count("*").alias(count_col), *extra_aggs)

    total_masks = F.sum(mask_count(F.col("text"))).alias("processed_masks")
    keys_array = to_array_literal(
        [key._asdict() for key in run_keys], "run_id bigint, stamp string"
    )
    counts_df = outputs.spark.range(1).select(
        F.inline(keys_array).alias("run_id", "run_stamp")
    )
    for dataset_counts_df in (
        count_by_run(outputs.read_lines("valid"), "valid_count"),
        count_by_run(outputs.read_lines("invalid"), "invalid_count"),
        count_by_run(outputs.read_reviews("processed"), "processed_count", total_masks),
        count_by_run(outputs.read_lines("discarded"), "discarded_count"),
        count_by_run(outputs.read_lines("aggregates"), "restaurant_count"),
    ):
        counts_df = counts_df.join(dataset_counts_df, "run_id", "left")
    return counts_df.select(
        *counts_df.drop("processed_masks").columns, "processed_masks"
    ).fillna(0)
