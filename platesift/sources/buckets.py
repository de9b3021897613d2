"""Parquet directories that are bucketed and sorted by key, so joins do not shuffle them.

Spark tracks bucketing only in its catalog, so a directory is registered as an external table just
long enough to write it or plan a read. Dropping the table leaves the files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platesift.functions.sql_text import quote
from platesift.sources import files
from platesift.sources.compression import table_codec


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write one bucket file per shuffle partition, shuffling only if not partitioned by the keys."""
    spark = df.sparkSession
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table(spark) as table_name:
        location = files.qualify_path(spark, path)
        writer.saveAsTable(
            table_name, "parquet", path=location, compression=table_codec(spark)
        )
    files.write_text(spark, f"{path}/_buckets", str(num_buckets))


def get_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the number of buckets in a directory, or 0 if it is not bucketed."""
    metadata_path = f"{path}/_buckets"
    return (
        int(files.read_text(spark, metadata_path))
        if files.exists(spark, metadata_path)
        else 0
    )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame | None:
    """Read a directory as a bucketed table, or return ``None`` if it is not bucketed."""
    num_buckets = get_bucket_count(spark, path)
    key_cols = ", ".join(keys)
    if not num_buckets:
        return None
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({key_cols})"
            f" SORTED BY ({key_cols}) INTO {num_buckets} BUCKETS LOCATION {quote(files.qualify_path(spark, path))}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.platesift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
