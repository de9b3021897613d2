"""Replay a stored table through a streaming job, for example to backfill before going live.

A replay can be interrupted at any point and rerun: all batches are staged in one atomic write, each
is moved atomically to the landing directory, and the job first processes any batches already there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.sources import files
from platesift.sources.lines import export_lines, stream_lines
from platesift.streaming.job import StreamJob

DELIVERIES = 3


def replay_rows(job: StreamJob, df: DataFrame, order_col: str) -> None:
    """Replay a table as several batches of Parquet files, in ascending ``order_col`` order."""
    writer = _with_delivery_batch(df, order_col).write.partitionBy("delivery")
    files.publish(job.spark, _staging_path(job), writer.parquet)
    reader = job.spark.readStream.schema(df.schema).option(
        "recursiveFileLookup", "true"
    )
    _deliver_batches(job, reader.parquet)


def replay_lines(job: StreamJob, lines_df: DataFrame) -> None:
    """Replay raw lines as several batches of gzip files, in ascending ``line_id`` order."""
    export_lines(
        _with_delivery_batch(lines_df, "line_id"),
        _staging_path(job),
        by="delivery",
        compressed=True,
    )
    _deliver_batches(job, lambda landing_path: stream_lines(job.spark, landing_path))


def _staging_path(job: StreamJob) -> str:
    return f"{job.path}/waiting"


def _with_delivery_batch(df: DataFrame, order_col: str) -> DataFrame:
    probabilities = [i / DELIVERIES for i in range(1, DELIVERIES)]
    bounds = df.approxQuantile(order_col, probabilities, 0.01)
    batch_index = sum(
        ((F.col(order_col) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    return df.withColumn("delivery", F.format_string("%06d", batch_index))


def _deliver_batches(job: StreamJob, open_stream: Callable[[str], DataFrame]) -> None:
    """Move each staged batch atomically to the landing directory.

    After each move, the job resumes from its checkpoint, processes the batch and stops.
    """
    landing_path = f"{job.path}/landing"

    def process_available() -> None:
        query = job.start(open_stream(landing_path))
        try:
            query.awaitTermination()
        finally:
            query.stop()

    if files.children(job.spark, landing_path):
        process_available()
    for batch_dir in files.children(job.spark, _staging_path(job)):
        files.move(
            job.spark,
            f"{_staging_path(job)}/{batch_dir}",
            f"{landing_path}/{batch_dir}",
        )
        process_available()
