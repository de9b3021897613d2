"""Helpers for adding expensive expressions and array literals to a query plan."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``value`` once per row regardless of downstream operations.

    Predicate pushdown inlines a column's expression into a downstream filter once per reference,
    so a text would be masked or parsed several times. A generator blocks that pushdown.
    """
    return rows.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def with_optional_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like :func:`with_costly_column`, but allow the column to be pruned if it is unused.

    Spark neither inlines a nondeterministic projection nor pushes any filter below it.
    """
    return rows.withColumn(name, F.when(F.spark_partition_id() >= 0, value))


def to_array_literal(records: Sequence[Mapping[str, object]], schema: str) -> Column:
    """Convert a short list of records to an array literal that ``F.inline`` expands into rows."""
    return F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")
