"""Joins between a batch and a table that may be far larger."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift import runtime
from platesift.operators.columns import to_array_literal

# A million rows with a few numeric columns produce a hash table of tens of megabytes.
BROADCAST_ROWS = 1_000_000
# Up to this many keys are pushed down to the Parquet reader, which can skip pages of sorted files.
MAX_PUSHDOWN_KEYS = 100
ROWS_PER_SALT = 200_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1_000

_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast. Triggers a count."""
    return rows.count() <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise the join shuffles."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def materialize_and_broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, but materialize the rows first.

    Intended for expensive, usually small DataFrames with numeric and string columns.
    """
    head_rows = rows.take(runtime.ROWS_PER_FETCH)
    if len(head_rows) == runtime.ROWS_PER_FETCH:
        return broadcast_if_small(runtime.checkpoint(rows))
    schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
    records = to_array_literal([row.asDict() for row in head_rows], schema)
    return F.broadcast(
        rows.sparkSession.range(0, 1, numPartitions=1).select(F.inline(records))
    )


def build_key_filter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows whose key is in the batch, or all rows if the batch is large.

    Neither case shuffles the rows, so the filter is safe with skewed keys.
    """
    batch_keys = batch.select(*keys)
    key_count = batch_keys.count()
    if key_count > BROADCAST_ROWS:
        return lambda rows: rows
    predicate = F.lit(True)
    if key_count <= MAX_PUSHDOWN_KEYS:
        bigint_columns = [
            name for name, dtype in batch_keys.dtypes if dtype == "bigint"
        ]
        key_rows = batch_keys.select(bigint_columns).collect()
        for name in bigint_columns:
            predicate &= F.col(name).isin(list({row[name] for row in key_rows}))
    return lambda rows: rows.filter(predicate).join(
        F.broadcast(batch_keys), list(keys), "left_semi"
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a narrow lookup table with unique keys."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti shuffle join that handles key skew in ``rows``.

    Rows with hot keys are salted, and the table's rows for those keys are replicated per salt.
    """
    keys = list(keys)
    salt_counts = rows.groupBy(keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    top_keys = (
        salt_counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(runtime.checkpoint(top_keys))
    num_salts = F.coalesce("_salts", F.lit(1))
    hashable_columns = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*hashable_columns), num_salts)
    )
    replicated = table.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def excluding(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield an anti join like :func:`join_lookup`, optimized for wide, mostly unmatched rows.

    Run actions on the result inside the ``with`` block. If the table is too large to broadcast, a
    Bloom filter of its keys is broadcast instead, as one 64-bit word per row. Only the possible
    matches are shuffled for an exact comparison.
    """
    if fits_broadcast(table):
        yield rows.join(F.broadcast(table), list(keys), "left_anti")
        return
    dtypes = dict(rows.dtypes)
    hash_sql = f"xxhash64({', '.join(f'try_cast(`{name}` AS {dtypes[name]})' for name in keys)})"
    slot = F.expr(f"pmod({hash_sql}, {max(BROADCAST_ROWS, 1)})").alias("_slot")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({hash_sql} >> {shift} & 63))" for shift in (46, 52, 58)
        )
    )
    bloom_filter = table.groupBy(slot).agg(F.bit_or(bitmask).alias("_word"))
    probed = rows.select("*", slot).join(F.broadcast(bloom_filter), "_slot", "left")
    might_match = F.col("_word").bitwiseAND(bitmask).eqNullSafe(bitmask)
    with runtime.cached(
        probed.filter(might_match).drop("_slot", "_word")
    ) as candidates:
        unmatched = probed.filter(~might_match).drop("_slot", "_word")
        yield unmatched.unionByName(salted_join(candidates, table, keys, "left_anti"))


def filter_new_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key is not in the table. The batch must have one row per key."""
    existing_keys = (
        table.select(*keys).transform(build_key_filter(batch, keys)).distinct()
    )
    return batch.join(existing_keys, list(keys), "left_anti")
