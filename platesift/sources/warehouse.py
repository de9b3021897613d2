"""The directory of Parquet tables that the built-in jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platesift.model import HISTORY_DDL, LINE_DDL, WORD_DDL
from platesift.operators.masking import parse_word_entries
from platesift.sources import files
from platesift.sources.store import ReviewStore

TABLE_DDLS = {
    "reviews": HISTORY_DDL,
    "inappropriate_words": WORD_DDL,
    "review_lines": LINE_DDL,
    "word_lines": LINE_DDL,
    "feed_runs": "run_id bigint, started_at timestamp",
    "review_schemas": "schema_name string, schema_json string",
    "review_verdicts": "stored_id bigint, is_offensive boolean, decided_at timestamp",
    "review_lookups": "lookup_id bigint, restaurant_id bigint, review_id bigint, as_of timestamp",
    "erasure_requests": "request_id bigint, restaurant_id bigint, review_id bigint",
}

# Spark's minimum file split size, and the amount of feed data that justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 2**20
_FEED_TASK_BYTES = 300_000


class Warehouse:
    """Read-only access to one ``<name>.parquet`` file or folder per table in :data:`TABLE_DDLS`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_DDLS[name]).parquet(self.path(name))

    @property
    def reviews(self) -> DataFrame:
        """All records accepted by previous runs."""
        return self.table("reviews")

    @property
    def words(self) -> DataFrame:
        """The word list stored by previous runs."""
        return self.table("inappropriate_words")

    @property
    def feed(self) -> DataFrame:
        """The raw feed lines of pending runs.

        Lines are expensive to parse relative to their size, so the table is repartitioned if Spark
        would read it in too few tasks. A large table is never shuffled for this.
        """
        lines_df = self.table("review_lines")
        size_bytes = files.size(self.spark, self.path("review_lines"))
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // _FEED_TASK_BYTES
        )
        if num_partitions > 2 * (size_bytes // _MIN_SPLIT_BYTES + 1):
            return lines_df.repartition(num_partitions, "line_id")
        return lines_df

    @property
    def word_lines(self) -> DataFrame:
        """The raw word list lines of pending runs."""
        return self.table("word_lines")

    @property
    def waiting_words(self) -> DataFrame:
        """The pending word list entries, parsed from :attr:`word_lines`."""
        return parse_word_entries(self.word_lines).withColumnRenamed("line_id", "id")

    @property
    def runs(self) -> DataFrame:
        """The start time of each previous and pending run."""
        return self.table("feed_runs")

    @property
    def schemas(self) -> DataFrame:
        """User-supplied JSON Schemas."""
        return self.table("review_schemas")

    @property
    def verdicts(self) -> DataFrame:
        """Moderators' decisions on stored rows."""
        return self.table("review_verdicts")

    @property
    def lookups(self) -> DataFrame:
        """Point-in-time lookup requests for reviews."""
        return self.table("review_lookups")

    @property
    def erasure_requests(self) -> DataFrame:
        """Requests from authors to delete their reviews."""
        return self.table("erasure_requests")

    def open_store(self, path: str) -> ReviewStore:
        """Open a store at ``path`` that builds on these reviews and words without copying them."""
        store = ReviewStore(self.spark, path)
        store.reviews.adopt(self.path("reviews"))
        store.words.adopt(self.path("inappropriate_words"))
        return store
