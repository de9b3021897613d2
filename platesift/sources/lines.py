"""Read and write text files as rows of raw lines, preserving line order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platesift.operators.joins import materialize_and_broadcast_if_small
from platesift.runtime import iter_rows_paginated
from platesift.sources import files
from platesift.sources.compression import text_options

_BYTE_ORDER_MARK = "\ufeff"
_SPLIT_KEY = ["file", "split_start"]


def read_lines(spark: SparkSession, path: str, folders: str | None = None) -> DataFrame:
    """Read every line of a file, directory or glob, including blank lines.

    Each row has ``line`` plus the metadata columns that :func:`number_lines` needs. For files in
    ``name=value`` directories, ``folders`` is the partition column DDL, e.g. 'run_id bigint'.
    """
    if files.is_hidden(path):
        raise ValueError(
            f"Spark would skip {path}; give it a name that does not start with _ or ."
        )
    if folders is None:
        return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    return _with_file_metadata(spark.read.schema(f"value string, {folders}").text(path))


def stream_lines(spark: SparkSession, landing_path: str, **options: str) -> DataFrame:
    """Stream lines from files arriving anywhere under a directory. See :func:`read_lines`."""
    reader = spark.readStream.options(recursiveFileLookup="true", **options)
    return _with_file_metadata(reader.text(landing_path))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    metadata_cols = {
        "file": F.col("_metadata.file_path"),
        "split_start": F.col("_metadata.file_block_start"),
    }
    return text_df.withColumns(metadata_cols).withColumnRenamed("value", "line")


def number_lines(lines_df: DataFrame, *folders: str) -> DataFrame:
    """Add a consecutive, 1-based ``position``, ordered by ``folders``, file name and line order.

    The lines are not shuffled. Each task numbers the rows of its file splits as it reads them, and
    only the row counts, one per split, are shuffled to compute each split's offset.

    ``lines_df`` may have been filtered since it was read, but not shuffled. It is scanned twice
    and must be cached or checkpointed so that both scans see the same file splits.
    """
    indexed_df = with_split_position(lines_df)
    split_window = Window.orderBy(
        *folders, _natural_sort_key(F.col("file")), *_SPLIT_KEY
    )
    lines_before = F.sum("_lines").over(split_window) - F.col("_lines")
    offsets_df = (
        indexed_df.groupBy(*folders, *_SPLIT_KEY)
        .agg(F.count("*").alias("_lines"), F.min("_row").alias("_first"))
        .select(*_SPLIT_KEY, (lines_before - F.col("_first") + 1).alias("_shift"))
    )
    joined_df = indexed_df.join(
        materialize_and_broadcast_if_small(offsets_df), _SPLIT_KEY
    )
    return joined_df.select(
        *lines_df.columns, (F.col("_row") + F.col("_shift")).alias("position")
    )


def with_split_position(lines_df: DataFrame) -> DataFrame:
    """Add ``_row`` to order lines within a file split. The input must not have been shuffled."""
    return lines_df.withColumn("_row", F.monotonically_increasing_id())


def sort_in_file_order(indexed_df: DataFrame) -> DataFrame:
    """Sort lines from :func:`with_split_position` so they are written in their original order."""
    keyed_df = indexed_df.select(
        "line", *_SPLIT_KEY, "_row", _natural_sort_key(F.col("file")).alias("_name")
    )
    return keyed_df.orderBy("_name", *_SPLIT_KEY, "_row").select("line")


def _natural_sort_key(name: Column) -> Column:
    """Return a sort key that zero-pads numbers, so ``part-9`` sorts before ``part-10``."""
    padded = F.regexp_replace(name, r"\d+", "0" * 20 + "$0")
    return F.regexp_replace(padded, r"0*(\d{20,})", "$1")


def write_lines(lines_df: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Publish the ``line`` column verbatim as a directory of text files."""
    writer = lines_df.select(
        _escape_leading_bom(_is_first_in_partition())
    ).write.options(**text_options(compressed))
    files.publish(lines_df.sparkSession, path, writer.text)


def export_lines(
    lines_df: DataFrame, path: str, *, by: str | None = None, compressed: bool = False
) -> None:
    """Publish a table of raw lines as files that read back in ``line_id`` order.

    ``by`` names a column to partition the output by. It must be non-decreasing in ``line_id``.
    """
    if by is None:
        sorted_df = lines_df.repartitionByRange("line_id").sortWithinPartitions(
            "line_id"
        )
        write_lines(sorted_df, path, compressed=compressed)
        return
    partitions_df = lines_df.groupBy(by).agg(F.min("line_id").alias("start"))
    first_line_ids = [row.start for row in iter_rows_paginated(partitions_df, by)]
    if not first_line_ids:
        write_lines(lines_df, f"{path}/{by}=0", compressed=compressed)
        return
    is_first_in_file = _is_first_in_partition() | F.col("line_id").isin(first_line_ids)
    sorted_df = lines_df.repartitionByRange("line_id").sortWithinPartitions(
        by, "line_id"
    )
    writer = sorted_df.select(
        by, _escape_leading_bom(is_first_in_file)
    ).write.partitionBy(by)
    files.publish(
        lines_df.sparkSession, path, writer.options(**text_options(compressed)).text
    )


def _is_first_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0


def _escape_leading_bom(is_first_in_file: Column) -> Column:
    """Double a byte order mark at the start of a file, because readers strip the first one."""
    line = F.col("line")
    needs_escape = is_first_in_file & line.startswith(_BYTE_ORDER_MARK)
    return (
        F.when(needs_escape, F.concat(F.lit(_BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )
