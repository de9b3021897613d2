"""Base classes for streaming jobs: a job directory, checkpointing and exactly-once processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platesift.runtime import cached, default_settings

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path``.

    After a failure Spark replays the last micro-batch. Each batch therefore gets a label that is
    stable across retries and serves as the idempotency key for its writes.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        ``interval`` is the trigger interval, such as '1 minute'. Without it, the query processes
        all available data and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.apply(batch_df, f"{query_id}_{batch_id:08d}")

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch. Must be idempotent, even after a partial attempt."""


class StatefulDedupeJob(StreamJob):
    """A job that deduplicates rows by key, tracking the selected row in Spark's state store.

    Rows arrive ordered by the unique ID column named by ``arrival``. The state holds only a few
    numbers per key, including ``winner``, the selected row's ID, and a micro-batch looks up only
    its own keys. The rows themselves are unioned with the state updates, so text is never stored in
    state. State never expires, so it uses RocksDB unless the session configures a provider.
    """

    output_mode = "update"
    arrival = "id"

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        candidates_df = self.entrants(stream_df)
        combined_df = candidates_df.unionByName(
            self.standings(candidates_df), allowMissingColumns=True
        )
        with default_settings(self.spark, _STATE_STORE_DEFAULTS):
            return super().start(combined_df, interval)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Materialize the batch even when there is nothing left to write, because the state store
        # only commits if the batch is computed.
        with cached(batch_df, eager=True) as combined_df:
            state_df = combined_df.filter("winner IS NOT NULL")
            selected_ids_df = state_df.selectExpr(f"winner AS {self.arrival}")
            deduped_df = combined_df.filter("winner IS NULL").join(
                selected_ids_df, self.arrival, "left_semi"
            )
            self.record(deduped_df, state_df, label)

    @abstractmethod
    def entrants(self, stream_df: DataFrame) -> DataFrame:
        """Return the candidate rows to deduplicate."""

    @abstractmethod
    def standings(self, candidates_df: DataFrame) -> DataFrame:
        """Return a streaming aggregate by key, with the selected row's ID in ``winner``."""

    @abstractmethod
    def record(self, deduped_df: DataFrame, state_df: DataFrame, label: str) -> None:
        """Write the batch's newly selected rows, given the updated state for its keys."""
