"""Filter Parquet rows by position to avoid shuffling wide columns.

Rows are selected using a few narrow columns and their position in the file. The selection is
encoded as a bitmap, one bit per row, and applied as a filter on a second scan of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.operators.joins import broadcast_if_small
from platesift.runtime import checkpoint

ROW_POSITION_COLUMNS = ("_file", "_index")

_WORDS_PER_BLOCK = 4
_BLOCK_EXPR = f"_index div {64 * _WORDS_PER_BLOCK} AS _block"
_WORD_INDEX_EXPR = f"int(_index div 64 % {_WORDS_PER_BLOCK})"
_BIT_MASK_EXPR = "shiftleft(1L, int(_index % 64))"


def with_file_place(rows: DataFrame) -> DataFrame:
    """Add ``ROW_POSITION_COLUMNS`` to rows read directly from Parquet files."""
    position_cols = (F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index"))
    return rows.withColumns(dict(zip(ROW_POSITION_COLUMNS, position_cols)))


def filter_by_position(rows: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return the rows whose ``ROW_POSITION_COLUMNS`` match a row of ``positions_df``.

    ``positions_df`` is evaluated eagerly. The rows are shuffled only if the bitmap is too large to
    broadcast, and are then distributed in small blocks.
    """
    bitmap_words = (
        F.expr(f"bit_or(if({_WORD_INDEX_EXPR} = {i}, {_BIT_MASK_EXPR}, 0))")
        for i in range(_WORDS_PER_BLOCK)
    )
    bitmap_df = positions_df.groupBy("_file", F.expr(_BLOCK_EXPR)).agg(
        F.array(*bitmap_words).alias("_words")
    )
    return (
        rows.selectExpr("*", _BLOCK_EXPR)
        .join(broadcast_if_small(checkpoint(bitmap_df)), ["_file", "_block"])
        .filter(f"(_words[{_WORD_INDEX_EXPR}] & {_BIT_MASK_EXPR}) != 0")
        .drop(*ROW_POSITION_COLUMNS, "_block", "_words")
    )
