"""Bitmap prefiltering to avoid shuffling texts in joins that match only some rows.

A table of findings or decisions quickly becomes too large to broadcast, but a bitmap of its hashed
keys stays small. Rows whose bit is unset cannot match and skip the shuffle. The rest go through an
exact join, so false positives cost time but never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.llm.cluster import is_broadcastable, stored
from platesift.operators.joins import salted_join

# The false positive rate is about 1 in 32 until the bitmap reaches its 32 MB cap. At 50 million
# keys it is about 1 in 6.
BITS_PER_KEY = 32
MOST_PAGES = 2**13

_PAGE_BITS = 2**15


def flag_join_candidates(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Flag the rows whose join key may exist in the materialized ``lookup`` table.

    Returns the join ``key``, the original ``row`` as a struct, and a ``suspect`` flag that is true
    for every row with a match and false for null keys.
    """
    num_pages = min(lookup.count() * BITS_PER_KEY // _PAGE_BITS + 1, MOST_PAGES)
    bit_position = {
        "page": F.pmod(F.expr(f"xxhash64(key) div {_PAGE_BITS}"), F.lit(num_pages)),
        "bit": F.pmod(F.xxhash64("key"), F.lit(_PAGE_BITS)),
    }
    join_key = F.col(key).cast(lookup.schema[key].dataType).alias("key")
    bitmaps = stored(
        lookup.select(join_key)
        .withColumns(bit_position)
        .repartition("page")
        .groupBy("page")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    byte = F.expr("int(conv(hex(substr(bitmap, int(bit div 8) + 1, 1)), 16, 10))")
    is_candidate = F.col("key").isNotNull() & F.getbit(
        byte, F.expr("int(bit % 8)")
    ).eqNullSafe(1)
    return (
        df.select(join_key, F.struct("*").alias("row"))
        .withColumns(bit_position)
        .join(F.broadcast(bitmaps), "page", "left")
        .select("key", "row", is_candidate.alias("suspect"))
    )


def sparse_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow, materialized lookup table (inner, left, left_semi or left_anti).

    A small lookup table is broadcast. Otherwise only candidate rows are shuffled, and hot keys are
    salted.
    """
    lookup_columns = lookup.drop(key).columns if how in ("inner", "left") else []
    if is_broadcastable(lookup):
        input_columns = [f"`{name}`" for name in df.columns]
        return df.join(F.broadcast(lookup), key, how).select(
            *input_columns, *lookup_columns
        )
    flagged = flag_join_candidates(df, lookup, key)
    joined = salted_join(
        flagged.filter("suspect"), lookup.withColumnRenamed(key, "key"), ["key"], how
    )
    if how in ("left", "left_anti"):
        joined = joined.unionByName(
            flagged.filter("NOT suspect"), allowMissingColumns=True
        )
    return joined.select("row.*", *lookup_columns)
