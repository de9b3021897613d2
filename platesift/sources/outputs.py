"""A run's five output datasets, each partitioned as ``run_stamp=<timestamp>/run_id=<number>``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from platesift.sources import files, records
from platesift.sources.compression import text_options
from platesift.sources.lines import write_lines

DATASETS = ("valid", "invalid", "processed", "discarded", "aggregates")


class RunKey(NamedTuple):
    """Partition key of a run's outputs. The run ID distinguishes runs with the same timestamp."""

    stamp: str
    run_id: int


class Outputs:
    """Reads and writes output datasets. Each is published atomically, even when it is empty.

    If ``compressed`` is set, new files are gzipped. Reads handle both plain and gzipped files.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        aggregations: str,
        *,
        compressed: bool = False,
    ) -> None:
        self.spark = spark
        self._compressed = compressed
        self._roots = {dataset: f"{output}/{dataset}" for dataset in DATASETS}
        self._roots["aggregates"] = aggregations

    def path(self, dataset: str, run: RunKey) -> str:
        return f"{self._roots[dataset]}/run_stamp={run.stamp}/run_id={run.run_id}"

    def has(self, run: RunKey, datasets: Sequence[str] = DATASETS) -> bool:
        return all(
            files.exists(self.spark, self.path(dataset, run)) for dataset in datasets
        )

    def runs(self, dataset: str) -> list[RunKey]:
        """List the runs that have published a dataset."""
        root = self._roots[dataset]
        return [
            RunKey(
                stamp_dir.removeprefix("run_stamp="),
                int(run_id_dir.removeprefix("run_id=")),
            )
            for stamp_dir in files.children(self.spark, root)
            for run_id_dir in files.children(self.spark, f"{root}/{stamp_dir}")
        ]

    def write_lines(self, dataset: str, run: RunKey, lines_df: DataFrame) -> None:
        """Publish 'valid' or 'invalid' lines verbatim."""
        write_lines(lines_df, self.path(dataset, run), compressed=self._compressed)

    def write_reviews(self, dataset: str, run: RunKey, reviews_df: DataFrame) -> None:
        """Publish 'processed' or 'discarded' reviews with the feed's five fields."""
        self._write_records(dataset, run, records.to_review_records(reviews_df))

    def write_summary(self, run: RunKey, summary_df: DataFrame) -> None:
        self._write_records("aggregates", run, records.to_summary_records(summary_df))

    def read_lines(self, dataset: str, run: RunKey | None = None) -> DataFrame:
        """Read any dataset as raw lines.

        If ``run`` is omitted, read all runs and include ``run_stamp`` and ``run_id``.
        """
        return self._read(dataset, run, "text", "value string").withColumnRenamed(
            "value", "line"
        )

    def read_reviews(self, dataset: str, run: RunKey | None = None) -> DataFrame:
        return records.from_review_records(
            self._read(dataset, run, "json", records.REVIEW_RECORD_DDL)
        )

    def read_summary(self, run: RunKey | None = None) -> DataFrame:
        records_df = self._read("aggregates", run, "json", records.SUMMARY_RECORD_DDL)
        return records.from_summary_records(records_df)

    def _write_records(self, dataset: str, run: RunKey, records_df: DataFrame) -> None:
        writer = records.json_writer(records_df).options(
            **text_options(self._compressed)
        )
        files.publish(self.spark, self.path(dataset, run), writer.save)

    def _read(
        self, dataset: str, run: RunKey | None, file_format: str, schema_ddl: str
    ) -> DataFrame:
        if run is not None:
            return self.spark.read.load(
                self.path(dataset, run), file_format, schema_ddl
            )
        partitioned_ddl = f"{schema_ddl}, run_stamp string, run_id bigint"
        if not files.children(self.spark, self._roots[dataset]):
            return self.spark.createDataFrame([], partitioned_ddl)
        return self.spark.read.load(self._roots[dataset], file_format, partitioned_ddl)
