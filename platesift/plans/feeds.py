"""Validate, load, audit and repair the pending feed and word list."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.batch.runs import publish_validation_results
from platesift.functions.schema_document import SchemaDocument, SchemaError
from platesift.model import REVIEW_COLUMNS
from platesift.operators import feed_audit
from platesift.operators.columns import to_array_literal
from platesift.operators.validation import (
    check_against_schemas,
    check_reviews,
    load_schema,
    get_valid_reviews,
)
from platesift.plans.defaults import REPORTING_POLICY, report_outputs
from platesift.policy import Policy
from platesift.runtime import (
    cached,
    checkpoint,
    run_in_parallel,
    iter_rows_paginated,
    new_workspace,
)
from platesift.sources import files
from platesift.sources.lines import export_lines, read_lines, write_lines
from platesift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCHEMAS_PER_PASS = 16


def validate_feed(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Split the feed files into valid and quarantined lines, so that no invalid line is lost.

    Both outputs are written verbatim. Returns every written ``line`` with ``is_valid``.
    """
    workspace = workspace or new_workspace(spark, "validated-feed")
    outputs, run_key = report_outputs(spark, workspace, REPORTING_POLICY)
    write_lines(Warehouse(spark, data_dir).feed, f"{workspace}/feed")
    checked = check_reviews(read_lines(spark, f"{workspace}/feed"))
    with cached(checked.select("line", "is_valid"), eager=True) as lines:
        publish_validation_results(
            lines.filter("is_valid"), lines.filter("NOT is_valid"), outputs, run_key
        )
    valid, invalid = (
        outputs.read_lines(status, run_key).withColumn(
            "is_valid", F.lit(status == "valid")
        )
        for status in ("valid", "invalid")
    )
    return valid.union(invalid)


def load_reviews(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Append the valid lines from the feed files to the stored reviews, as typed columns.

    New rows continue the stored id sequence in line order and keep their own ``run_id``. Text is
    not masked, and duplicates are kept. Returns the full table.
    """
    workspace = workspace or new_workspace(spark, "loaded-reviews")
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.open_store(f"{workspace}/store")
    with cached(
        get_valid_reviews(_round_trip_lines_by_run(warehouse.feed, f"{workspace}/feed"))
    ) as reviews:
        store.append_reviews(reviews, "waiting")
    return store.reviews.read()


def load_lexicon(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Append the entries from the word list files to the stored list.

    Each line is one entry, trimmed of whitespace; blank lines are skipped. New rows continue the
    stored id sequence in line order, which is also the order in which entries are applied. Returns
    the full list.
    """
    workspace = workspace or new_workspace(spark, "loaded-words")
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.open_store(f"{workspace}/store")
    store.append_words(
        _round_trip_lines_by_run(warehouse.word_lines, f"{workspace}/words"), "waiting"
    )
    return store.words.read()


def _round_trip_lines_by_run(lines: DataFrame, path: str) -> DataFrame:
    export_lines(lines, path, by="run_id")
    return read_lines(lines.sparkSession, path, folders="run_id bigint")


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invalid line and rejection reason.

    The reasons are listed in :data:`platesift.operators.validation.REASONS`. A line that is
    'malformed' has no other reason.
    """
    checked = check_reviews(Warehouse(spark, data_dir).feed)
    return checked.select("line_id", F.explode("reasons").alias("reason"))


def validate_with_supplied_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed against user-supplied schemas, returning one row per schema and line.

    Schemas may only use the basic keywords. Any other schema is logged and skipped before the feed
    is read. Regardless of the schema, ``publishedAt`` must be in the feed's timestamp format.
    """
    results, _ = _verdicts(Warehouse(spark, data_dir), basic_only=True)
    return results.select("schema_name", "line_id", "is_valid")


def validate_with_any_schema(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Validate the feed against each supplied schema, allowing all JSON Schema keywords.

    Lines are written verbatim, partitioned by schema and validity. Returns the failed rules for
    each schema and line. An invalid or unsupported schema instead gets a single row with a null
    ``line_id`` and its ``schema_error``.
    """
    path = f"{workspace or new_workspace(spark, 'split-by-schema')}/lines"
    results, errors = _verdicts(Warehouse(spark, data_dir), basic_only=False)
    files.publish(
        spark, path, results.write.partitionBy("schema_name", "is_valid").parquet
    )
    failed_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    written = spark.read.schema(results.schema).parquet(path)
    error_rows = F.inline(
        to_array_literal(errors, "schema_name string, schema_error string")
    )
    return written.select(
        "schema_name", "line_id", "is_valid", failed_rules
    ).unionByName(spark.range(1).select(error_rows), allowMissingColumns=True)


def _verdicts(
    warehouse: Warehouse, basic_only: bool
) -> tuple[DataFrame, list[dict[str, str]]]:
    """Return the validation results for usable schemas and the errors for skipped ones."""
    errors = []

    def iter_usable_schemas() -> Iterator[tuple[str, SchemaDocument]]:
        for name, text in iter_rows_paginated(warehouse.schemas, "schema_name"):
            try:
                yield name, load_schema(warehouse.spark, text, basic_only=basic_only)
            except SchemaError as error:
                log.warning("schema %s is left out: %s", name, error)
                errors.append({"schema_name": name, "schema_error": str(error)})

    usable_schemas = iter_usable_schemas()
    batch_results = []
    while (
        schema_batch := dict(islice(usable_schemas, SCHEMAS_PER_PASS))
    ) or not batch_results:
        batch_results.append(check_against_schemas(warehouse.feed, schema_batch))
    return reduce(DataFrame.union, batch_results), errors


def feed_quality_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's failure rate per run, to detect a bad upstream release.

    Returns one row per run and reason, including 'any' and reasons that did not occur, with the
    failed line count, the failure rate, and the previous run's failure rate.
    """
    return feed_audit.summarise_quality_by_run(Warehouse(spark, data_dir).feed)


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types observed in each run, to detect schema drift.

    Includes every line that is a single JSON object, valid or not. Returns one row per run,
    top-level key and type, with the line count and the first matching line.
    """
    return feed_audit.profile_fields(Warehouse(spark, data_dir).feed)


def repair_quarantine(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Recover lines whose only errors are extra keys, quoted numbers or a different date format.

    Repaired lines are written to ``recovered`` as a separate feed. The remaining invalid lines are
    written verbatim to ``quarantine``. Returns the recovered reviews with their ``line_id``.
    """
    workspace = workspace or new_workspace(spark, "repairs")
    repair_results = checkpoint(
        feed_audit.repair_rejected(Warehouse(spark, data_dir).feed)
    )
    recovered = repair_results.filter("is_valid")
    unrecoverable = repair_results.filter("NOT is_valid").select(
        F.col("original").alias("line")
    )
    run_in_parallel(
        spark,
        lambda: export_lines(recovered, f"{workspace}/recovered"),
        lambda: write_lines(unrecoverable, f"{workspace}/quarantine"),
    )
    return recovered.select("line_id", *REVIEW_COLUMNS)


def lost_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reviews that only appear in invalid lines, so that senders can be asked to resend them.

    A line identifies a review if both its ids are usable. Returns each such review that is neither
    stored nor in a valid line, with its rejected line count and last rejected line.
    """
    warehouse = Warehouse(spark, data_dir)
    return feed_audit.find_lost_reviews(warehouse.feed, warehouse.reviews)


def run_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Reconcile every pending line, so that its outcome can be reported to the sender.

    Returns line counts per run and outcome (``fate``): invalid, duplicate, superseded, or the
    outputs that the line is routed to once all pending lines and words are loaded.
    """
    warehouse = Warehouse(spark, data_dir)
    word_lists = [warehouse.words, warehouse.waiting_words]
    outcomes = feed_audit.classify_line_outcomes(
        warehouse.feed, warehouse.reviews, word_lists, policy
    )
    return outcomes.groupBy("run_id", "fate").agg(F.count("*").alias("line_count"))
