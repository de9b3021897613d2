"""State persisted between runs: all accepted reviews, the word list and the current reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.functions.lexicon import equals_any_ignore_case
from platesift.functions.text import MASK, digest
from platesift.model import HISTORY_DDL, REVIEW_KEY, REVIEW_DDL, VERSION_KEY, WORD_DDL
from platesift.operators.joins import broadcast_if_small, excluding, join_lookup
from platesift.operators.masking import dedupe_entries, parse_word_entries
from platesift.operators.moderation import current_reviews, moderate, remasked
from platesift.operators.versions import (
    latest_version,
    filter_new_or_updated,
    build_version_timeline,
    with_published_ts,
)
from platesift.runtime import cached, checkpoint
from platesift.sources.lines import number_lines
from platesift.sources.places import ROW_POSITION_COLUMNS, filter_by_position
from platesift.sources.run_log import RunLog
from platesift.sources.tables import KeyedTable, Table

_CURRENT_DDL = f"id bigint, {REVIEW_DDL}, published_ts timestamp, ratio_pct bigint, review_length bigint"


class ReviewStore:
    """A set of tables under one root directory. Each table is created on its first write.

    Attributes:
        reviews: Every accepted record, unmasked and numbered in arrival order.
        words: The word list, in the order in which entries are applied.
        archive: Superseded versions that :meth:`compact` has moved out of ``reviews``.
        current: Each review's latest version with masked text and metrics, as of the last
            :meth:`refresh_current`.
        runs: The log of runs started on this store.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.reviews = Table(spark, f"{path}/reviews", HISTORY_DDL)
        self.words = Table(spark, f"{path}/words", WORD_DDL)
        self.archive = Table(spark, f"{path}/archive", HISTORY_DDL)
        self.current = KeyedTable(spark, f"{path}/current", _CURRENT_DDL, REVIEW_KEY)
        self.runs = RunLog(spark, f"{path}/runs")

    def next_run_id(self) -> int:
        logged_ids = self.runs.ids().values()
        return (
            max(
                logged_ids
                or [self.reviews.latest("run_id"), self.words.latest("run_id")]
            )
            + 1
        )

    def append_reviews(self, reviews_df: DataFrame, label: str) -> None:
        """Append reviews in file order. They must have a ``run_id`` and come from cached lines."""
        if not self.reviews.has(label):
            self.reviews.append(self.with_next_ids(reviews_df), label)

    def with_next_ids(self, reviews_df: DataFrame) -> DataFrame:
        """Assign sequential IDs as :meth:`append_reviews` does. This scans the input once."""
        last_id = self.reviews.latest("id")
        return _assign_ids(
            reviews_df, max(last_id, self.archive.latest("id", if_empty=last_id))
        )

    def append_words(self, lines_df: DataFrame, label: str) -> None:
        """Parse and append word list lines, which must come from files and have a ``run_id``."""
        if not self.words.has(label):
            with cached(parse_word_entries(lines_df)) as entries_df:
                self.words.append(
                    _assign_ids(entries_df, self.words.latest("id")), label
                )

    def refresh_current(self) -> DataFrame:
        """Refresh ``current`` from the reviews and words tables, and return it.

        After the initial build, refreshes are incremental: new rows are compared with the matching
        reviews, and only new word list entries are applied to existing texts. If entries were
        deleted, texts that contain a mask are remasked from their originals. If reviews were
        deleted, the table is fully rebuilt.
        """
        label = self._versions()
        applied_labels = [change.label for change in self.current.changes()]
        if label in applied_labels:
            return self.current.read()
        prev_reviews_version, prev_words_version = map(
            int, (applied_labels or ["0_0"])[-1].split("_")
        )
        overwrite_labels = [
            *self.reviews.replacements_since(prev_reviews_version),
            *self.words.replacements_since(prev_words_version),
        ]
        if applied_labels and all(
            overwrite.startswith("compacted_") for overwrite in overwrite_labels
        ):
            self._take_in_news(prev_reviews_version, prev_words_version, label)
        elif (
            applied_labels
            and label == f"{prev_reviews_version}_{prev_words_version + 1}"
        ):
            self.current.upsert(self._unmasked(), label)
        else:
            self.current.replace(
                current_reviews(self.reviews.read(), self.words.read()), label
            )
        return self.current.read()

    def _versions(self) -> str:
        return f"{self.reviews.version()}_{self.words.version()}"

    def _take_in_news(
        self, prev_reviews_version: int, prev_words_version: int, label: str
    ) -> None:
        columns = self.current.schema.names
        # Skip a compaction that only rewrote rows that have already been processed.
        if self.reviews.has(f"compacted_{prev_reviews_version}"):
            prev_reviews_version += 1
        with cached(
            latest_version(self.reviews.changed_since(prev_reviews_version))
        ) as incoming_df:
            new_or_updated_df = filter_new_or_updated(
                incoming_df, self.current.near(incoming_df)
            )
            updates_df = moderate(new_or_updated_df, self.words.read()).select(columns)
            if self.words.version() > prev_words_version:
                remasked_df = remasked(
                    self.current.read(), self._entries_new_since(prev_words_version)
                )
                updates_df = latest_version(
                    updates_df.union(remasked_df.select(columns))
                )
            self.current.upsert(updates_df, label)

    def _unmasked(self) -> DataFrame:
        """Remask current reviews after word list deletions and return those whose text changed."""
        masked_df = self.current.read().filter(F.col("text").contains(MASK))
        candidates_df = checkpoint(
            masked_df.select("id", digest(F.col("text")).alias("held"))
        )
        originals_df = self.reviews.read().join(broadcast_if_small(candidates_df), "id")
        remasked_df = moderate(with_published_ts(originals_df), self.words.read())
        return remasked_df.filter(digest(F.col("text")) != F.col("held"))

    def _entries_new_since(self, version: int) -> DataFrame:
        """Return the words added after ``version``, excluding duplicates of earlier entries."""
        deduped_df = dedupe_entries(self.words.read())
        return deduped_df.join(self.words.changed_since(version), "id", "left_semi")

    def compact(self) -> None:
        """Keep only current rows in ``reviews``; archive superseded versions and drop duplicates.

        The archive is written first, so a failure between the two writes loses no data. Only keys
        and timestamps are shuffled; review text is copied directly from the old files to the new.
        """
        changes = self.reviews.changes()
        if not changes or changes[-1].label.startswith("compacted_"):
            return
        label = f"compacted_{changes[-1].number}"
        reviews_df = self.reviews.read_placed()
        timeline_df = build_version_timeline(
            with_published_ts(reviews_df).select(
                "id", *VERSION_KEY, *ROW_POSITION_COLUMNS
            )
        )
        with cached(
            timeline_df.select(*VERSION_KEY, *ROW_POSITION_COLUMNS, "valid_to")
        ) as versions_df:
            archived_df = with_published_ts(self.archive.read())
            superseded_df = versions_df.filter("valid_to IS NOT NULL")
            unarchived_df = superseded_df.join(
                archived_df, list(VERSION_KEY), "left_anti"
            )
            self.archive.append(filter_by_position(reviews_df, unarchived_df), label)
            self.reviews.replace(
                filter_by_position(reviews_df, versions_df.filter("valid_to IS NULL")),
                label,
            )

    def remove_words(self, entries: Sequence[str]) -> None:
        """Delete all case-insensitive matches from the word list, then refresh ``current``."""
        self.refresh_current()
        _delete(self.words, equals_any_ignore_case(F.col("word"), entries))
        self.refresh_current()

    def withdraw(self, run_id: int) -> None:
        """Delete a run's reviews and words, and restore the archived versions it superseded.

        Duplicates already dropped by compaction cannot be restored in place of a deleted row.
        """
        is_from_run = F.col("run_id") == run_id
        live_df = self.reviews.read()
        archived_df = self.archive.read()
        if self.archive.version() and not live_df.filter(is_from_run).isEmpty():
            affected_keys_df = (
                live_df.filter(is_from_run).select(*REVIEW_KEY).distinct()
            )
            prior_versions_df = join_lookup(
                archived_df.filter(~is_from_run),
                affected_keys_df,
                REVIEW_KEY,
                "left_semi",
            )
            self.reviews.append(latest_version(prior_versions_df), f"restored_{run_id}")
        restored_ids_df = self.reviews.appended(f"restored_{run_id}").select("id")
        if self.archive.version() and not self.archive.has(f"withdrawn_{run_id}"):
            retained_df = archived_df.filter(~is_from_run).join(
                broadcast_if_small(restored_ids_df), "id", "left_anti"
            )
            self.archive.replace(retained_df, f"withdrawn_{run_id}")
        _delete(self.reviews, is_from_run)
        _delete(self.words, is_from_run)

    def copy_without(self, excluded_keys_df: DataFrame, path: str) -> ReviewStore:
        """Copy the store to ``path``, excluding all rows with the given distinct review keys."""
        target_store = ReviewStore(self.spark, path)
        if target_store.reviews.version() and not target_store.reviews.has("copied"):
            raise ValueError(f"{path} already holds another store")

        for source, target in (
            (self.reviews, target_store.reviews),
            (self.archive, target_store.archive),
        ):
            with excluding(source.read(), excluded_keys_df, REVIEW_KEY) as retained_df:
                target.replace(retained_df, "copied")
        target_store.words.replace(self.words.read(), "copied")
        self.refresh_current()
        target_store.current.replace(self.current.without(excluded_keys_df), "1_1")
        self.runs.copy_to(target_store.runs)
        return target_store


def _delete(table: Table, condition: Column) -> None:
    df = table.read()
    if not df.filter(condition).isEmpty():
        table.replace(df.filter(~condition), f"reduced_{table.version()}")


def _assign_ids(df: DataFrame, last_id: int) -> DataFrame:
    return number_lines(df, "run_id").withColumn("id", F.col("position") + last_id)
