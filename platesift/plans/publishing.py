"""Jobs that mask the review history and publish reviews and summaries from it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.batch.backfill import backfill
from platesift.batch.runs import publish
from platesift.functions.schema_document import SchemaDocument
from platesift.model import HISTORY_DDL
from platesift.operators import moderation
from platesift.operators.masking import mask_text
from platesift.operators.summaries import summarise_restaurants
from platesift.operators.validation import check_fields
from platesift.operators.versions import latest_version
from platesift.plans.defaults import REPORTING_POLICY, report_outputs
from platesift.policy import Policy
from platesift.runtime import new_workspace
from platesift.schemas import AGGREGATE_SCHEMA
from platesift.sources.outputs import Outputs, RunKey
from platesift.sources.tables import Table
from platesift.sources.warehouse import Warehouse


def mask_reviews(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write a masked copy of the full history, including superseded versions.

    Only the text differs from the stored rows. Returns each row's ``id`` and masked ``text``.
    """
    workspace = workspace or new_workspace(spark, "masked-history")
    warehouse = Warehouse(spark, data_dir)
    masked_table = Table(spark, f"{workspace}/masked_reviews", HISTORY_DDL)
    masked_table.replace(mask_text(warehouse.reviews, warehouse.words), "masked")
    return masked_table.read().select("id", "text")


def review_measures(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Compute the metrics that explain each stored row's routing, including superseded versions.

    Returns the mask count, word count, swear word ratio and length of each row's masked text, its
    age in days, and whether it is outdated.
    """
    warehouse = Warehouse(spark, data_dir)
    return moderation.compute_row_metrics(warehouse.reviews, warehouse.words, policy)


def current_reviews(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Register each review's latest version, masked, as the temporary view ``current_reviews``.

    The view includes all reviews; consumers can filter on ``swear_word_ratio`` and ``is_outdated``.
    """
    warehouse = Warehouse(spark, data_dir)
    masked = mask_text(
        latest_version(warehouse.reviews), warehouse.words, optional=True
    )
    current = moderation.with_metrics(masked)
    moderation.to_review_view(current, policy).createOrReplaceTempView(
        "current_reviews"
    )
    return spark.table("current_reviews")


def write_processed(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Publish current reviews that are not both offensive and outdated, as JSON Lines for display.

    An excluded review never falls back to an older version. Returns the written records.
    """
    warehouse = Warehouse(spark, data_dir)
    return _write_reviews(
        warehouse, "processed", policy.is_processed(), policy, workspace
    )


def write_discarded(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Publish the current reviews that are offensive or outdated, as JSON Lines for moderators.

    Returns the written records.
    """
    warehouse = Warehouse(spark, data_dir)
    return _write_reviews(
        warehouse, "discarded", policy.is_discarded(), policy, workspace
    )


def restaurant_summary(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Publish each restaurant's review count, mean rating, mean length and review age statistics.

    Aggregates all current reviews, including discarded ones. Returns the written records with the
    age fields flattened, and registers them as the temporary view ``restaurant_summary``.
    """
    outputs, run_key = _write_summary(Warehouse(spark, data_dir), policy, workspace)
    outputs.read_summary(run_key).createOrReplaceTempView("restaurant_summary")
    return spark.table("restaurant_summary")


def check_aggregates(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Write the summary records and validate them against the output schema before downstream use.

    Validation fails for a restaurant with no ratings or with a future-dated review. Returns each
    restaurant with ``is_valid`` and its comma-separated ``failed_fields``.
    """
    outputs, run_key = _write_summary(Warehouse(spark, data_dir), policy, workspace)
    summary_lines = outputs.read_lines("aggregates", run_key)
    return check_fields(summary_lines, SchemaDocument.of(AGGREGATE_SCHEMA)).select(
        F.get_json_object("line", "$.restaurantId")
        .try_cast("bigint")
        .alias("restaurant_id"),
        (F.size("failed_fields") == 0).alias("is_valid"),
        F.array_join("failed_fields", ",").alias("failed_fields"),
    )


def strict_restaurant_summary(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Publish under the strict policy, where each review is either processed or discarded.

    Returns the written summaries. They cover only reviews with no violations, so restaurants with
    no clean reviews are omitted.
    """
    workspace = workspace or new_workspace(spark, "strict-outputs")
    outputs, run_key = report_outputs(spark, workspace, policy)
    store = Warehouse(spark, data_dir).open_store(f"{workspace}/store")
    publish(store.refresh_current(), outputs, run_key, replace(policy, strict=True))
    return outputs.read_summary(run_key)


def backfill_run_summaries(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Backfill the summaries for every past run, for example to recover lost outputs.

    Each run is recomputed from the reviews and words stored up to that run, using its start time as
    the reference time. Returns one summary per run and restaurant known as of that run.
    """
    workspace = workspace or new_workspace(spark, "backfill")
    warehouse = Warehouse(spark, data_dir)
    return backfill(
        warehouse.reviews, warehouse.words, warehouse.runs, f"{workspace}/run_summaries"
    )


def _write_reviews(
    warehouse: Warehouse,
    dataset: str,
    condition: Column,
    policy: Policy,
    workspace: str | None,
) -> DataFrame:
    workspace = workspace or new_workspace(warehouse.spark, dataset)
    outputs, run_key = report_outputs(warehouse.spark, workspace, policy)
    current = moderation.current_reviews(warehouse.reviews, warehouse.words)
    outputs.write_reviews(dataset, run_key, current.filter(condition))
    return outputs.read_reviews(dataset, run_key)


def _write_summary(
    warehouse: Warehouse, policy: Policy, workspace: str | None
) -> tuple[Outputs, RunKey]:
    workspace = workspace or new_workspace(warehouse.spark, "summary")
    outputs, run_key = report_outputs(warehouse.spark, workspace, policy)
    current = moderation.current_reviews(warehouse.reviews, warehouse.words)
    outputs.write_summary(run_key, summarise_restaurants(current, policy))
    return outputs, run_key
