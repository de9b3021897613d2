"""Roll back a run, or erase individual reviews at their authors' request."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.batch.runs import (
    read_all_published_reviews,
    finalize_run,
    finish_open_run,
)
from platesift.model import REVIEW_KEY
from platesift.operators.joins import excluding, join_lookup
from platesift.operators.summaries import summarise_restaurants
from platesift.operators.validation import check_reviews
from platesift.policy import STAMP_FORMAT, Policy
from platesift.runtime import checkpoint
from platesift.sources.lines import sort_in_file_order, read_lines, with_split_position
from platesift.sources.outputs import Outputs, RunKey
from platesift.sources.run_log import Run
from platesift.sources.store import ReviewStore


def withdraw_run(
    store: ReviewStore,
    run_id: int,
    output: str,
    aggregations: str,
    policy: Policy | None = None,
    *,
    compressed: bool = False,
) -> Run:
    """Roll back a run by deleting its reviews and words, then publish results without them.

    Later runs are retained. The withdrawal is idempotent and is recorded as a separate run with no
    input lines. If ``compressed`` is true, its outputs are written with gzip.
    """
    name = f"withdrawal_of_{run_id}"
    run = store.runs.find(name)
    if run is None:
        next_run_id = store.next_run_id()
        if run_id in store.runs.ids().values():
            store.runs.mark(run_id, "withdrawn")
        finish_open_run(store)
        paths = (None, None, None, output, aggregations)
        run = Run(
            name,
            max(next_run_id, run_id + 1),
            *paths,
            policy or Policy(),
            compressed=compressed,
        )
        store.runs.add(run)
    if not store.runs.is_marked(run.run_id, "finished"):
        store.withdraw(run_id)
        finalize_run(store, run)
    return run


def erase_reviews(
    requests_df: DataFrame,
    store: ReviewStore,
    outputs: Outputs,
    new_store_path: str,
    new_outputs: Outputs,
) -> ReviewStore:
    """Rewrite a store and all of its run outputs to new locations, omitting the requested reviews.

    Each request has a ``restaurant_id`` and a ``review_id``; nulls, duplicates and unknown reviews
    are ignored. A line in the valid or invalid dataset is dropped if both its ids pass validation
    and match a request. Each run's summaries are recomputed from its remaining records, using that
    run's policy.

    The source directories are only read, so an interruption loses no data and a retry does only the
    remaining work. The library never deletes what an earlier call wrote: erasure is complete only
    once the caller has switched to the new directories and deleted the old ones.
    """
    finish_open_run(store)
    erasure_keys_df = checkpoint(requests_df.select(*REVIEW_KEY).dropna().distinct())
    new_store = store.copy_without(erasure_keys_df, new_store_path)
    valid_keys_df = erasure_keys_df.filter("restaurant_id > 0")
    for run_key in outputs.runs("valid"):
        with excluding(
            _read_keyed_lines(outputs, "valid", run_key), valid_keys_df, REVIEW_KEY
        ) as retained_df:
            new_outputs.write_lines("valid", run_key, retained_df)
    for run_key in outputs.runs("invalid"):
        retained_df = join_lookup(
            _read_keyed_lines(outputs, "invalid", run_key),
            valid_keys_df,
            REVIEW_KEY,
            "left_anti",
        )
        new_outputs.write_lines("invalid", run_key, sort_in_file_order(retained_df))
    for dataset in ("processed", "discarded"):
        for run_key in outputs.runs(dataset):
            with excluding(
                outputs.read_reviews(dataset, run_key), erasure_keys_df, REVIEW_KEY
            ) as retained_df:
                new_outputs.write_reviews(dataset, run_key, retained_df)
    for run_key in outputs.runs("aggregates"):
        policy = _resolve_policy(store, run_key)
        reviews_df = read_all_published_reviews(new_outputs, run_key, policy)
        new_outputs.write_summary(run_key, summarise_restaurants(reviews_df, policy))
    return new_store


def with_review_key(lines_df: DataFrame) -> DataFrame:
    """Add the review key columns parsed from each line. Both are null unless both ids are valid."""
    has_valid_key = (F.col("restaurant_id") > 0) & (F.col("review_id") > 0)
    key_cols = (F.when(has_valid_key, F.col(name)).alias(name) for name in REVIEW_KEY)
    return check_reviews(lines_df).select(*lines_df.columns, *key_cols)


def _read_keyed_lines(outputs: Outputs, dataset: str, run_key: RunKey) -> DataFrame:
    lines_df = read_lines(outputs.spark, outputs.path(dataset, run_key))
    return with_review_key(with_split_position(lines_df)).fillna(0, list(REVIEW_KEY))


def _resolve_policy(store: ReviewStore, run_key: RunKey) -> Policy:
    """Return the run's policy, overriding ``now`` with the key's timestamp if they differ."""
    run_names = [
        name for name, run_id in store.runs.ids().items() if run_id == run_key.run_id
    ]
    policy = store.runs.find(run_names[0]).policy if run_names else Policy()
    if policy.stamp == run_key.stamp:
        return policy
    now = datetime.strptime(run_key.stamp, STAMP_FORMAT).replace(tzinfo=timezone.utc)
    return replace(policy, now=now)
