"""Backfill per-restaurant summaries for past runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platesift.model import SUMMARY_METRICS
from platesift.operators.past_runs import summarise_by_run
from platesift.sources import records
from platesift.sources.tables import Table


class _RunSummaryStore(Table):
    """Summary records stored as JSON Lines, partitioned by ``run_id``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, f"{records.SUMMARY_RECORD_DDL}, run_id bigint")

    def _read_files(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).json(list(paths))

    def _write_files(self, df: DataFrame, path: str, kind: str) -> None:
        records.json_writer(df.hint("rebalance", "run_id")).partitionBy("run_id").save(
            path
        )


def backfill(
    history_df: DataFrame, words_df: DataFrame, runs_df: DataFrame, path: str
) -> DataFrame:
    """Recompute the restaurant summaries as of each past run, write them, and read them back.

    Rerunning the backfill atomically overwrites the previous backfill's output for all runs.
    """
    table = _RunSummaryStore(history_df.sparkSession, path)
    summaries_df = records.to_summary_records(
        summarise_by_run(history_df, words_df, runs_df), "run_id"
    )
    table.replace(summaries_df, f"backfill_{table.version() + 1}")
    written_df = records.from_summary_records(table.read())
    return written_df.select("run_id", "restaurant_id", *SUMMARY_METRICS)
