"""File-based tables with atomic, idempotent writes.

Each change is committed atomically as one directory, ``<number>-<kind>-<label>``. A change whose
label already exists is skipped, so a retried run or micro-batch is applied exactly once. A table
supports one writer at a time; readers need no coordination because committed changes are immutable.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platesift.operators import joins
from platesift.sources import files
from platesift.sources.buckets import get_bucket_count, read_bucketed, write_bucketed
from platesift.sources.compression import table_codec
from platesift.sources.places import filter_by_position, with_file_place

MAX_LOOSE_PARTS = 100
MAX_PENDING_UPSERTS = 200


class Change(NamedTuple):
    """One commit to a table, stored as a directory.

    ``kind`` describes its contents:

    - 'part': appended or upserted rows.
    - 'packed': the compacted rows of the immediately preceding parts.
    - 'full': a snapshot that overwrites the table.
    - 'merged': a compacted snapshot with unchanged contents.
    - 'link': the path of external data.
    """

    number: int
    kind: str
    label: str


_ADOPTION_CHANGE = Change(1, "link", "adopted")


def _in_force(changes: list[Change]) -> list[Change]:
    """Return the changes that have not been superseded by a later one."""
    snapshot_indices = [
        i for i, change in enumerate(changes) if change.kind not in ("part", "packed")
    ]
    last_packed = max(
        (change.number for change in changes if change.kind == "packed"), default=0
    )
    candidates = changes[max(snapshot_indices, default=0) :]
    return [
        change
        for change in candidates
        if change.kind != "part" or change.number > last_packed
    ]


def _with_change_number(rows: DataFrame) -> DataFrame:
    relative_path = F.substring_index("_metadata.file_path", "/", -2)
    return rows.withColumn(
        "_change", F.substring_index(relative_path, "-", 1).cast("int")
    )


class Table:
    """A table that supports appends and full overwrites. Each file is sorted by ``keys``."""

    def __init__(
        self, spark: SparkSession, path: str, schema_ddl: str, keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema_ddl)
        self.keys = list(keys)

    def changes(self) -> list[Change]:
        """List all committed changes, oldest first."""
        name_parts = (
            name.split("-", 2) for name in files.children(self.spark, self.path)
        )
        return [Change(int(number), kind, label) for number, kind, label in name_parts]

    def has(self, label: str) -> bool:
        return any(change.label == label for change in self.changes())

    def version(self) -> int:
        """Return the latest change number, or 0 if the table does not exist yet."""
        return max((change.number for change in self.changes()), default=0)

    def read(self, version: float = math.inf) -> DataFrame:
        """Read a snapshot at ``version``, by default the latest. Later changes are not visible."""
        return self._combined(
            _in_force([c for c in self.changes() if c.number <= version])
        )

    def read_placed(self) -> DataFrame:
        """Read the live files with row position columns. The table must exist."""
        return self._load(self._live(), with_file_place)

    def changed_since(self, version: int) -> DataFrame:
        """Return the table's rows that were written after ``version``.

        If the required change directories have been cleaned up, all rows are treated as changed.
        """
        new_changes = [change for change in self.changes() if change.number > version]
        if new_changes and new_changes[-1].number == version + len(new_changes):
            new_changes = [
                change
                for change in new_changes
                if change.kind not in ("merged", "packed")
            ]
        return self._combined(_in_force(new_changes))

    def replacements_since(self, version: int) -> list[str]:
        """Return the labels of full overwrites committed after ``version``."""
        return [
            c.label for c in self.changes() if c.kind == "full" and c.number > version
        ]

    def appended(self, label: str) -> DataFrame:
        """Return the rows appended under ``label``."""
        return self._load(
            [change for change in self.changes() if change.label == label][:1]
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows, dropping columns that are not in the table schema.

        Once ``MAX_LOOSE_PARTS`` consecutive parts accumulate, they are compacted into one. Each
        row is rewritten this way at most once.
        """
        if not self.has(label):
            self._commit("part", label, rows)
            uncompacted_parts = [
                change for change in self._live() if change.kind == "part"
            ]
            if len(uncompacted_parts) >= MAX_LOOSE_PARTS:
                self._commit(
                    "packed", label, self._load(uncompacted_parts).hint("rebalance")
                )

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if not self.has(label):
            self._commit("full", label, rows)

    def merge(self) -> None:
        """Compact the table into a single snapshot so readers do not open many small files."""
        live_changes = self._live()
        if len(live_changes) > 1:
            self._commit("merged", live_changes[-1].label, self.read())

    def adopt(self, location: str) -> None:
        """Initialize the table from existing Parquet data, read in place and never modified."""
        if not self.version():
            files.write_text(self.spark, self._path_of(_ADOPTION_CHANGE), location)
        elif self.adopted_path() != location:
            raise ValueError(f"{self.path} already has other content")

    def adopted_path(self) -> str | None:
        link_path = self._path_of(_ADOPTION_CHANGE)
        return (
            files.read_text(self.spark, link_path)
            if files.exists(self.spark, link_path)
            else None
        )

    def latest(self, column: str, if_empty: int = 0) -> int:
        """Return the maximum of a column, which must be non-decreasing across changes."""
        for change in reversed(self._live()):
            (max_value,) = self._load([change]).agg(F.max(column)).first()
            if max_value is not None:
                return max_value
        return if_empty

    def obsolete_paths(self) -> list[str]:
        """List superseded change directories for a retention job to delete."""
        live_changes = self._live()
        obsolete_changes = (
            change for change in self.changes() if change not in live_changes
        )
        return [
            self._path_of(change)
            for change in obsolete_changes
            if change.kind != "link"
        ]

    def _live(self) -> list[Change]:
        return _in_force(self.changes())

    def _combined(self, changes: Sequence[Change]) -> DataFrame:
        return self._load(changes)

    def _path_of(self, change: Change) -> str:
        return f"{self.path}/{change.number:08d}-{change.kind}-{change.label}"

    def _load(
        self,
        changes: Sequence[Change],
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        if not changes:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        paths = [self._path_of(change) for change in changes]
        if changes[0].kind != "link":
            return transform(self._read_files(paths))
        # Read external data separately because it may have its own partition layout.
        external_df = transform(
            self._read_files([files.read_text(self.spark, paths[0])]).to(self.schema)
        )
        return (
            external_df.union(transform(self._read_files(paths[1:])))
            if paths[1:]
            else external_df
        )

    def _commit(self, kind: str, label: str, rows: DataFrame) -> None:
        path = self._path_of(Change(self.version() + 1, kind, label))
        rows = rows.to(self.schema)
        files.publish(
            self.spark,
            path,
            lambda staging_path: self._write_files(rows, staging_path, kind),
        )

    def _read_files(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write_files(self, rows: DataFrame, path: str, kind: str) -> None:
        sorted_df = rows.sortWithinPartitions(self.keys) if self.keys else rows
        sorted_df.write.parquet(path, compression=table_codec(self.spark))


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key.

    An upsert writes only its own rows, and readers filter out the rows it replaced. This never
    shuffles the base snapshot: small sets of upserted keys are broadcast, and large ones are
    shuffled to match its buckets. The upserted rows themselves are not shuffled either. Upserts too
    large to broadcast are merged into the base once they reach the fraction ``slack`` of its row
    count, which bounds write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        keys: Sequence[str],
        slack: float = 0.5,
    ) -> None:
        super().__init__(spark, path, schema_ddl, keys)
        self._slack = slack
        self._row_count = lru_cache(maxsize=4)(
            lambda *changes: self._load(changes).count()
        )
        self._unreplaced = lru_cache(maxsize=2)(self._pick_unreplaced)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Insert ``rows``, replacing existing rows with the same key. Keys need not be unique."""
        if not self.has(label):
            self._commit("part" if self.version() else "full", label, rows)
        base, *upserts = self._live()
        reached_merge_threshold = not self._fit_broadcast(upserts) and self._row_count(
            *upserts
        ) >= self._slack * self._row_count(base)
        if reached_merge_threshold or len(upserts) > MAX_PENDING_UPSERTS:
            self.merge()

    def near(self, batch_df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Return a superset of the rows matching the batch on the table key or its subset ``keys``.

        For a small batch, only matching rows are returned, and they are filtered during the scan.
        """
        return self._combined(
            self._live(), joins.build_key_filter(batch_df, keys or self.keys)
        )

    def without(self, keys_df: DataFrame) -> DataFrame:
        """Anti-join the table with the given distinct keys. An unchanged base stays bucketed."""
        base, *upserts = self._live()
        bucketed_df = None
        if not self._row_count(*upserts):
            bucketed_df = read_bucketed(
                self.spark, self._path_of(base), self.schema, self.keys
            )
        excluded_keys_df = self._hashed(keys_df, keys_df.count(), base)
        return (bucketed_df or self.read()).join(
            excluded_keys_df, self.keys, "left_anti"
        )

    def _combined(
        self,
        changes: Sequence[Change],
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return each key's rows from the latest change that contains the key."""
        if len(changes) < 2:
            return key_filter(self._load(changes))
        base, *upserts = changes
        upserts_df = key_filter(self._load(upserts, _with_change_number))
        last_changes_df = self._hashed(
            self._last_changes(upserts_df), self._row_count(*upserts), base
        )
        bucketed_df = None
        if not self._fit_broadcast(upserts):
            bucketed_df = read_bucketed(
                self.spark, self._path_of(base), self.schema, self.keys
            )
            upserts_df = key_filter(self._unreplaced(*upserts))
        elif len(upserts) > 1:
            upserts_df = upserts_df.join(last_changes_df, self.keys).filter(
                "_change = _last"
            )
        unchanged_df = key_filter(bucketed_df or self._load([base])).join(
            last_changes_df, self.keys, "left_anti"
        )
        return unchanged_df.select(self.schema.names).union(
            upserts_df.select(self.schema.names)
        )

    def _last_changes(self, versioned_df: DataFrame) -> DataFrame:
        return versioned_df.groupBy(self.keys).agg(F.max("_change").alias("_last"))

    def _pick_unreplaced(self, *upserts: Change) -> DataFrame:
        """Return the latest upserted rows per key. ``_unreplaced`` memoizes this across reads."""
        if len(upserts) == 1:
            return self._load(upserts)
        upserts_df = self._load(upserts, with_file_place)
        versioned_df = _with_change_number(upserts_df)
        latest_df = versioned_df.join(
            self._last_changes(versioned_df), self.keys
        ).filter("_change = _last")
        return filter_by_position(upserts_df, latest_df)

    def _write_files(self, rows: DataFrame, path: str, kind: str) -> None:
        if kind == "part":
            super()._write_files(rows, path, kind)
        else:
            write_bucketed(rows, path, self.keys)

    def _hashed(self, keys_df: DataFrame, row_count: int, base: Change) -> DataFrame:
        """Hint a broadcast or shuffle hash join if the keys fit in memory, avoiding a base sort."""
        if row_count <= joins.BROADCAST_ROWS:
            return F.broadcast(keys_df)
        num_buckets = get_bucket_count(self.spark, self._path_of(base))
        return (
            keys_df.hint("shuffle_hash")
            if row_count <= num_buckets * joins.BROADCAST_ROWS
            else keys_df
        )

    def _fit_broadcast(self, upserts: Sequence[Change]) -> bool:
        return not upserts or self._row_count(*upserts) <= joins.BROADCAST_ROWS
