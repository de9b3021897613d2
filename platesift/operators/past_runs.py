"""Point-in-time restaurant summaries for every past run, computed in one pass over the history.

Replaying the runs would mask and shuffle the history once per run. Instead, each row gets a
validity interval (span) covering the runs in which it was current, and its text is masked once,
recording the length delta from each entry. The word list is append-only, so a run applied exactly
the replacements from entries that existed at the time. Ratings and lengths are added at the start
of an interval and subtracted at its end. Only ages depend on each run's start time, so only
timestamps are exploded across runs, and only within their interval.

The ``turn`` column is the zero-based index of a past run, in run order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platesift.functions.arithmetic import (
    RATING_SUM_COLUMNS,
    mean_from_sums,
    rating_terms,
    truncated_quotient,
)
from platesift.functions.instants import age_days
from platesift.functions.text import MASK
from platesift.model import REVIEW_KEY, SUMMARY_METRICS
from platesift.operators.joins import broadcast_if_small
from platesift.operators.masking import with_replacements
from platesift.operators.versions import first_per_group, with_published_ts
from platesift.runtime import checkpoint

_SUM_COLUMNS = (*RATING_SUM_COLUMNS, "characters")


def summarise_by_run(
    history: DataFrame, words: DataFrame, runs: DataFrame
) -> DataFrame:
    """Summarise each restaurant as of each run, using that run's rows, word list and start time."""
    run_indices = broadcast_if_small(_turns(history, words, runs))
    past_runs = run_indices.filter(F.col("started_at").isNotNull())
    spans = checkpoint(
        _get_validity_intervals(
            history.join(run_indices, "run_id"), words, past_runs.count()
        )
    )
    entries = words.join(run_indices, "run_id").selectExpr(
        "id AS entry_id", "turn AS listed"
    )

    cumulative_window = Window.partitionBy("restaurant_id").orderBy("turn")
    review_count = F.col("review_count")
    return (
        _compute_age_metrics(spans, past_runs)
        .unionByName(
            _compute_sum_deltas(spans, broadcast_if_small(entries)),
            allowMissingColumns=True,
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in _SUM_COLUMNS}
        )
        .filter(review_count.isNotNull())
        .withColumn("rating_sum", F.col("rating_sum").cast("decimal(32,16)"))
        .withColumn("average_rating", mean_from_sums())
        .withColumn(
            "average_review_length",
            truncated_quotient(F.col("characters"), review_count),
        )
        .select("run_id", "restaurant_id", *SUMMARY_METRICS)
    )


def _turns(history: DataFrame, words: DataFrame, runs: DataFrame) -> DataFrame:
    """Map each run id in use to the first run index (``turn``) at which its rows are visible.

    ``started_at`` is set only for past runs.
    """
    stored_run_ids = checkpoint(history.select("run_id").distinct())
    past_runs = runs.filter(
        F.col("run_id") <= stored_run_ids.agg(F.max("run_id")).scalar()
    )
    preceding_window = Window.orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return checkpoint(
        past_runs.unionByName(
            stored_run_ids.union(words.select("run_id")), allowMissingColumns=True
        )
        .groupBy("run_id")
        .agg(F.max("started_at").alias("started_at"))
        .withColumn("turn", F.count("started_at").over(preceding_window))
    )


def _get_validity_intervals(
    history: DataFrame, words: DataFrame, num_runs: int
) -> DataFrame:
    """Return rows that were current for run indices ``[since, until)``, without their text."""
    length_deltas = F.transform(
        "replacements",
        lambda match: F.struct(
            match.entry_id.alias("entry_id"),
            (len(MASK) - F.length(match.form)).alias("characters"),
        ),
    )
    latest_first = (F.desc("published_ts"), "id")
    superseding_window = (
        Window.partitionBy(*REVIEW_KEY)
        .orderBy(*latest_first)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Deduplicate within each run first, so the window has at most one row per run and review.
    latest_per_run = first_per_group(
        with_published_ts(history), (*REVIEW_KEY, "turn"), *latest_first
    )
    return (
        with_replacements(latest_per_run, words)
        .select(
            *REVIEW_KEY,
            "id",
            "published_ts",
            "rating",
            F.col("turn").alias("since"),
            F.length("text").alias("characters"),
            length_deltas.alias("growths"),
        )
        .withColumn(
            "until",
            F.coalesce(F.min("since").over(superseding_window), F.lit(num_runs)),
        )
        .filter("since < until")
        .drop("id", "review_id")
    )


def _compute_sum_deltas(spans: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the change in each restaurant's rating and length sums at each run index."""
    span_columns = ("restaurant_id", "since", "until")
    rating_columns = (term.alias(name) for name, term in rating_terms().items())
    length_deltas = (
        spans.select(*span_columns, F.inline("growths"))
        .join(entries, "entry_id")
        .withColumn("since", F.greatest("since", "listed"))
        .filter("since < until")
        .select(*span_columns, "characters")
    )
    endpoints = F.explode(F.create_map("since", F.lit(True), "until", F.lit(False)))
    deltas = (
        F.when(F.col("begins"), F.col(name)).otherwise(-F.col(name))
        for name in _SUM_COLUMNS
    )
    return (
        spans.select(*span_columns, "characters", *rating_columns)
        .unionByName(length_deltas, allowMissingColumns=True)
        .select("*", endpoints.alias("turn", "begins"))
        .groupBy("restaurant_id", "turn")
        .agg(*(F.sum(delta).alias(name) for delta, name in zip(deltas, _SUM_COLUMNS)))
    )


def _compute_age_metrics(spans: DataFrame, past_runs: DataFrame) -> DataFrame:
    """Compute each restaurant's review count and ages for every run in which it had reviews."""
    run_index = F.explode(F.sequence("since", F.col("until") - 1)).alias("turn")
    age = age_days(F.col("published_ts"), F.col("started_at"))
    return (
        spans.select("restaurant_id", "published_ts", run_index)
        .join(past_runs, "turn")
        .groupBy("restaurant_id", "turn", "run_id")
        .agg(
            F.count("*").alias("review_count"),
            F.max(age).alias("age_oldest"),
            F.min(age).alias("age_newest"),
            truncated_quotient(F.sum(age), F.count("*")).alias("age_average"),
        )
    )
