"""Streaming jobs that consume raw lines."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.batch.runs import finalize_run, finish_open_run, ingest, read_schema
from platesift.functions.schema_document import SchemaDocument
from platesift.model import REVIEW_KEY, REVIEW_DDL, VERSION_KEY
from platesift.operators.moderation import pct_to_ratio, moderate
from platesift.operators.validation import (
    STANDARD_SCHEMA,
    check_reviews,
    get_valid_reviews,
)
from platesift.operators.versions import with_published_ts
from platesift.policy import Policy
from platesift.runtime import cached, run_in_parallel
from platesift.sources import files
from platesift.sources.lines import write_lines
from platesift.sources.run_log import Run
from platesift.sources.store import ReviewStore
from platesift.sources.tables import Table
from platesift.streaming.job import StatefulDedupeJob, StreamJob


class ContinuousRuns(StreamJob):
    """Runs the full pipeline once per micro-batch of :func:`~platesift.sources.lines.stream_lines`.

    Each run's reference time is the current time, or the policy's if ``fixed_clock`` is set.
    ``compressed`` writes the outputs with gzip, which is recommended for any large store.
    """

    def __init__(
        self,
        store: ReviewStore,
        path: str,
        output: str,
        aggregations: str,
        *,
        schema: str | None = None,
        policy: Policy | None = None,
        fixed_clock: bool = False,
        compressed: bool = False,
    ) -> None:
        super().__init__(store.spark, path)
        self._store = store
        self._schema = read_schema(store.spark, schema)
        self._paths = (None, schema, None, output, aggregations)
        self._policy = policy or Policy()
        self._fixed_clock = fixed_clock
        self._compressed = compressed

    def apply(self, batch_df: DataFrame, label: str) -> None:
        store = self._store
        run = store.runs.find(label)
        if run is None:
            finish_open_run(store)
            now = self._policy.now if self._fixed_clock else datetime.now(timezone.utc)
            policy = replace(self._policy, now=now)
            run = Run(
                label,
                store.next_run_id(),
                *self._paths,
                policy,
                compressed=self._compressed,
            )
            store.runs.add(run)
        ingest(store, run, batch_df, self._schema)
        finalize_run(store, run)


class FeedValidation(StreamJob):
    """Validates ``(run_id, line)`` rows and writes them to the ``valid`` or ``invalid`` folder."""

    def __init__(
        self, spark: SparkSession, path: str, schema: SchemaDocument = STANDARD_SCHEMA
    ) -> None:
        super().__init__(spark, path)
        self._schema = schema
        ddl = "run_id bigint, outcome string, count bigint"
        self._tallies = Table(spark, f"{path}/tallies", ddl)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        outcome = F.coalesce(F.get("reasons", 0), F.lit("valid")).alias("outcome")

        def write(dataset: str, lines_df: DataFrame) -> None:
            write_lines(lines_df, f"{self.path}/{dataset}/batch={label}")

        outcomes_df = check_reviews(batch_df, self._schema).select(
            "run_id", "line", outcome
        )
        with cached(outcomes_df, eager=True) as cached_df:
            run_in_parallel(
                self.spark,
                lambda: write("valid", cached_df.filter("outcome = 'valid'")),
                lambda: write("invalid", cached_df.filter("outcome != 'valid'")),
                lambda: self._tallies.append(
                    cached_df.groupBy("run_id", "outcome").count(), label
                ),
            )

    def counts(self) -> DataFrame:
        """Return cumulative line counts by run and outcome ('valid' or first rejection reason)."""
        counts_df = self._tallies.read()
        return counts_df.groupBy("run_id", "outcome").agg(
            F.sum("count").alias("line_count")
        )


class NewVersions(StatefulDedupeJob):
    """Appends valid lines to ``table``, deduplicated by version against ``history`` and the stream.

    The historical keys are loaded into state once, with the first micro-batch. ``dropDuplicates``
    is unsuitable because it keeps an arbitrary duplicate within a batch, not the one with the
    lowest ``line_id``.
    """

    arrival = "line_id"

    def __init__(self, spark: SparkSession, path: str, history: DataFrame) -> None:
        super().__init__(spark, path)
        self._stored = with_published_ts(history).select(*VERSION_KEY)
        self.table = Table(spark, f"{path}/versions", f"line_id bigint, {REVIEW_DDL}")

    def entrants(self, stream_df: DataFrame) -> DataFrame:
        return with_published_ts(get_valid_reviews(stream_df))

    def standings(self, candidates_df: DataFrame) -> DataFrame:
        path = f"{self.path}/stored_keys"
        files.publish(self.spark, path, self._stored.write.parquet)
        stored_keys_df = self.spark.readStream.schema(self._stored.schema).parquet(path)
        first_line_id = F.when(
            F.bool_and(F.col("line_id").isNotNull()), F.min("line_id")
        )
        keys_df = candidates_df.select(*VERSION_KEY, "line_id").unionByName(
            stored_keys_df, allowMissingColumns=True
        )
        return (
            keys_df.groupBy(*VERSION_KEY)
            .agg(first_line_id.alias("winner"))
            .filter("winner IS NOT NULL")
        )

    def record(self, deduped_df: DataFrame, state_df: DataFrame, label: str) -> None:
        self.table.append(deduped_df, label)


class OffensiveAlerts(StatefulDedupeJob):
    """Appends the first offensive line of each review to ``table``, with its text masked."""

    arrival = "line_id"

    def __init__(
        self, spark: SparkSession, path: str, words: DataFrame, policy: Policy
    ) -> None:
        super().__init__(spark, path)
        self._words = words
        self._policy = policy
        self.table = Table(
            spark,
            f"{path}/alerts",
            "restaurant_id bigint, review_id bigint, line_id bigint, text string,"
            " swear_word_ratio double",
        )

    def entrants(self, stream_df: DataFrame) -> DataFrame:
        return moderate(get_valid_reviews(stream_df), self._words).filter(
            self._policy.is_offensive()
        )

    def standings(self, candidates_df: DataFrame) -> DataFrame:
        return candidates_df.groupBy(*REVIEW_KEY).agg(F.min("line_id").alias("winner"))

    def record(self, deduped_df: DataFrame, state_df: DataFrame, label: str) -> None:
        self.table.append(
            deduped_df.withColumn("swear_word_ratio", pct_to_ratio()), label
        )


class LexiconUpdates(StreamJob):
    """Adds entries from incoming word list files to a store and re-masks its current reviews.

    Only the new entries are applied, and only the reviews that they change are written. The entries
    are stored with the ID of the next run, the first whose outputs will reflect them.
    """

    def __init__(self, store: ReviewStore, path: str) -> None:
        super().__init__(store.spark, path)
        self._store = store
        self._run_id = store.next_run_id()

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._store.append_words(
            batch_df.withColumn("run_id", F.lit(self._run_id)), label
        )
        self._store.refresh_current()
