"""Cluster utilities for the operators: code distribution, materialization and skew-safe joins."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.llm.arrays import SLICE_BYTES, slice_by_bytes, rebatch_by_key
from platesift.operators.joins import salted_join
from platesift.runtime import new_workspace
from platesift.sources import files

# Broadcast limit, counted as rows plus array elements. At a few numbers each, this gives a hash
# table of tens of megabytes.
BROADCAST_VALUES = 500_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "platesift-sources.zip"


def sanitize_text(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back."""
    spark = df.sparkSession
    path = new_workspace(spark, "corpus")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Check if a materialized table of narrow values can be broadcast. Runs a job to count them."""
    array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    values_per_row = sum(
        (F.coalesce(F.array_size(name), F.lit(0)) for name in array_columns), F.lit(1)
    )
    return (df.select(F.sum(values_per_row)).first()[0] or 0) <= BROADCAST_VALUES


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. The shuffle fallback assumes unskewed join keys."""
    return F.broadcast(df) if is_broadcastable(df) else df


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed, to a materialized lookup with unique keys.

    A small lookup table is broadcast. Otherwise hot keys are salted, and the lookup rows for
    those keys are replicated for each salt.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def make_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to slices of a text column with no nulls."""
    configure_python_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in slice_by_bytes(texts, slice_bytes)]
        )

    return F.arrow_udf(apply, return_type)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to batch slices containing about ``slice_bytes`` of ``text`` each."""
    configure_python_workers(df.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], slice_bytes):
                yield function(batch[chunk])

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to batches of complete groups. The caller must bound the group size."""
    configure_python_workers(df.sparkSession)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(function, rebatch_by_key(batches, key))

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def configure_python_workers(spark: SparkSession) -> None:
    """Configure a session to run this library's Python tasks.

    Spark's default Arrow batches hold tens of megabytes of documents, with several off-heap
    copies. The batch size is lowered for the rest of the session, unless it was set explicitly.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this library so that executors can import it even where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{new_workspace(spark, 'code')}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
