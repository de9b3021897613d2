"""End-to-end job: validate a feed, add it to the store, and publish results over the full history.

Each step commits by publishing one directory and is skipped if that directory exists. A run can
therefore be interrupted at any point and resubmitted without losing or duplicating rows. An open
run is completed before the next one starts, so the interruption does not affect its output.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.functions.schema_document import SchemaDocument
from platesift.operators.moderation import with_metrics
from platesift.operators.summaries import summarise_restaurants
from platesift.operators.validation import STANDARD_SCHEMA, checked_once, load_schema
from platesift.operators.versions import with_published_ts
from platesift.policy import Policy
from platesift.runtime import cached, run_in_parallel
from platesift.sources import files
from platesift.sources.lines import sort_in_file_order, read_lines, with_split_position
from platesift.sources.outputs import DATASETS, Outputs, RunKey
from platesift.sources.run_log import STATES, Run
from platesift.sources.store import ReviewStore

log = logging.getLogger(__name__)


def process_reviews(
    spark: SparkSession,
    feed: str,
    schema: str | None,
    word_list: str | None,
    output: str,
    aggregations: str,
    *,
    store: str | None = None,
    policy: Policy | None = None,
    name: str | None = None,
    run_id: int | None = None,
    load_only: bool = False,
    compressed: bool = False,
) -> Run:
    """Execute one run and return its run log entry.

    Args:
        spark: The Spark session to use.
        feed: A JSON Lines file, directory or glob.
        schema: A JSON Schema file describing one line, or ``None`` for the standard schema.
        word_list: Text files with one entry per line, to append to the stored word list.
        output: Directory for the ``valid``, ``invalid``, ``processed`` and ``discarded`` datasets.
        aggregations: Directory for the per-restaurant summaries.
        store: Directory where reviews and words accumulate. Defaults to ``<output>/store``.
        policy: The reference time and thresholds. Defaults to the current time and the standard
            thresholds.
        name: Identifies the run. If omitted, a submission with the same paths and unchanged input
            files matches an existing run, provided that run is unfinished or had the same policy.
            A started run is completed with its original settings; a finished run is skipped.
        run_id: The id stored with the run's rows. Defaults to the next available id.
        load_only: Stop once the feed is ingested. Resubmitting the run publishes its results.
        compressed: Write the outputs with gzip. Each run republishes the full history, so this is
            recommended for large stores.

    Raises:
        SchemaError: The schema cannot be applied. Like a missing input, this is detected before
            anything is written.
        ValueError: The name or output directories already belong to another run, an input has a
            file name that Spark ignores, or an open run cannot be completed.
    """
    policy = policy or Policy()
    review_store = ReviewStore(spark, store or f"{output}/store")
    paths = (feed, schema, word_list, output, aggregations)
    fingerprint = _fingerprint_inputs(spark, feed, schema, word_list)

    run = (
        review_store.runs.find(name)
        if name
        else _find_matching_run(review_store, paths, fingerprint, policy)
    )
    if run is None:
        new_run_id = review_store.next_run_id() if run_id is None else run_id
        run = Run(
            name or f"run_{new_run_id}_{fingerprint}",
            new_run_id,
            *paths,
            policy,
            fingerprint,
            compressed,
        )
        if new_run_id in review_store.runs.ids().values():
            raise ValueError(f"another run has the number {new_run_id}")
        if any(run.outputs(spark).has(run.key, [dataset]) for dataset in DATASETS):
            raise ValueError(f"another run has already published under {run.key}")
        finish_open_run(review_store)
    elif (run.paths, run.inputs) != (paths, fingerprint):
        raise ValueError(
            f"run {name} was begun with other paths or files; choose another name"
        )
    _execute_run(review_store, run, load_only)
    return run


def resume_run(spark: SparkSession, store: str, name: str | None = None) -> Run:
    """Resume a started run (the latest by default) using its recorded paths and policy."""
    review_store = ReviewStore(spark, store)
    run = review_store.runs.find(name) if name else review_store.runs.last()
    if run is None:
        raise LookupError(
            f"no run {f'named {name} ' if name else ''}has begun in {store}"
        )
    if run.feed is None:
        raise ValueError(
            f"run {run.name} belongs to a stream or a withdrawal; start that again"
        )
    _execute_run(review_store, run, load_only=False)
    return run


def finish_open_run(store: ReviewStore) -> None:
    """Complete the latest run if it was interrupted. An unrecoverable run must be withdrawn."""
    run = store.runs.last()
    if run is not None and _is_open(store, run):
        resume_run(store.spark, store.path, run.name)


def finalize_run(store: ReviewStore, run: Run) -> None:
    """Publish a run's results over all stored data and mark the run as finished."""
    publish(store.refresh_current(), run.outputs(store.spark), run.key, run.policy)
    store.runs.mark(run.run_id, "finished")
    log.info("run %s: results are published", run.name)


def _fingerprint_inputs(spark: SparkSession, *input_paths: str | None) -> str:
    file_listings = [path and files.list_files(spark, path) for path in input_paths]
    return hashlib.sha256(repr(file_listings).encode()).hexdigest()[:16]


def _find_matching_run(
    store: ReviewStore, paths: tuple, fingerprint: str, policy: Policy
) -> Run | None:
    """Return the existing run that matches an unnamed submission, if any."""
    auto_named_runs = [
        store.runs.find(name) for name in store.runs.ids() if name.endswith(fingerprint)
    ]
    for run in filter(None, [store.runs.last(), *auto_named_runs]):
        is_match = (run.paths, run.inputs) == (paths, fingerprint)
        if is_match and not store.runs.is_marked(run.run_id, "withdrawn"):
            if run.policy == policy or _is_open(store, run):
                return run
    return None


def _is_open(store: ReviewStore, run: Run) -> bool:
    is_closed = any(store.runs.is_marked(run.run_id, state) for state in STATES)
    return not is_closed and not run.outputs(store.spark).has(run.key)


def _execute_run(store: ReviewStore, run: Run, load_only: bool) -> None:
    spark = store.spark
    if not _is_open(store, run):
        log.info("run %s has already ended", run.name)
        return
    is_loaded = (
        run.outputs(spark).has(run.key, ("valid", "invalid"))
        and store.reviews.has(run.name)
        and (run.word_list is None or store.words.has(run.name))
    )
    if not is_loaded:
        if run.inputs != _fingerprint_inputs(
            spark, run.feed, run.schema, run.word_list
        ):
            raise ValueError(
                f"the input files of the unfinished run {run.run_id} have changed;"
                " restore them or withdraw that run"
            )
        schema = read_schema(spark, run.schema)
        lines_df = read_lines(spark, run.feed)
        steps = [lambda: ingest(store, run, lines_df, schema)]
        if run.word_list is not None:
            word_lines_df = read_lines(spark, run.word_list).withColumn(
                "run_id", F.lit(run.run_id)
            )
            steps.append(lambda: store.append_words(word_lines_df, run.name))
        store.runs.add(run)
        run_in_parallel(spark, *steps)
        log.info("run %s: feed and word list are stored", run.name)
    if not load_only:
        finalize_run(store, run)


def read_schema(spark: SparkSession, path: str | None) -> SchemaDocument:
    """Load the schema from a file, or return the standard schema if ``path`` is ``None``."""
    return (
        STANDARD_SCHEMA
        if path is None
        else load_schema(spark, files.read_text(spark, path))
    )


def ingest(
    store: ReviewStore, run: Run, lines_df: DataFrame, schema: SchemaDocument
) -> None:
    """Publish a run's valid and invalid lines and store the valid ones, parsing the feed once.

    Quarantined lines keep their feed order, which breaks ties between duplicates on reingestion.
    """
    with checked_once(lines_df, schema) as checked_df:
        valid_df = checked_df.filter("is_valid").withColumn("run_id", F.lit(run.run_id))
        valid_with_ids_df = store.with_next_ids(valid_df)
        invalid_df = sort_in_file_order(
            with_split_position(checked_df.filter("NOT is_valid"))
        )
        run_in_parallel(
            store.spark,
            lambda: publish_validation_results(
                valid_df, invalid_df, run.outputs(store.spark), run.key
            ),
            lambda: store.reviews.append(valid_with_ids_df, run.name),
        )


def publish_validation_results(
    valid_df: DataFrame, invalid_df: DataFrame, outputs: Outputs, run_key: RunKey
) -> None:
    """Publish a feed's valid and invalid lines verbatim."""
    run_in_parallel(
        outputs.spark,
        lambda: outputs.write_lines("valid", run_key, valid_df),
        lambda: outputs.write_lines("invalid", run_key, invalid_df),
    )


def publish(
    current_df: DataFrame, outputs: Outputs, run_key: RunKey, policy: Policy
) -> None:
    """Publish processed and discarded reviews and summaries. Each write scans ``current_df``."""
    run_in_parallel(
        outputs.spark,
        lambda: outputs.write_reviews(
            "processed", run_key, current_df.filter(policy.is_processed())
        ),
        lambda: outputs.write_reviews(
            "discarded", run_key, current_df.filter(policy.is_discarded())
        ),
        lambda: outputs.write_summary(
            run_key, summarise_restaurants(current_df, policy)
        ),
    )


def republish(
    outputs: Outputs, previous_key: RunKey, previous_policy: Policy, policy: Policy
) -> RunKey:
    """Republish a previous run's results as of a later reference time, keyed by that timestamp.

    Every current review is in at least one of the previous outputs, already masked. This therefore
    reads neither the history nor the word list, and only the summaries require a shuffle.
    """
    run_key = RunKey(policy.stamp, previous_key.run_id)
    with cached(
        read_all_published_reviews(outputs, previous_key, previous_policy), eager=True
    ) as current_df:
        publish(current_df, outputs, run_key, policy)
    return run_key


def read_all_published_reviews(
    outputs: Outputs, run_key: RunKey, policy: Policy
) -> DataFrame:
    """Union a run's processed and discarded reviews, using its policy to exclude the overlap."""
    discarded_only_df = read_published_reviews(outputs, "discarded", run_key).filter(
        ~policy.is_processed()
    )
    return read_published_reviews(outputs, "processed", run_key).union(
        discarded_only_df
    )


def read_published_reviews(
    outputs: Outputs, dataset: str, run_key: RunKey
) -> DataFrame:
    """Read a run's processed or discarded reviews and recompute metrics from the masked text."""
    return with_metrics(with_published_ts(outputs.read_reviews(dataset, run_key)))
