"""Helpers for building small test inputs and comparing results."""

import json
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platesift.model import HISTORY_DDL, LINE_DDL, WORD_DDL
from platesift.sources import files
from platesift.sources.warehouse import TABLE_DDLS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def create_arrow_table(rows, ddl):
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, ddl):
    return spark.createDataFrame(create_arrow_table(rows, ddl))


def create_history_df(spark, *reviews, first_id=1):
    """Create history rows with sequential IDs from (restaurant, review, text, rating, time)."""
    rows = [(row_id, *review, 1) for row_id, review in enumerate(reviews, first_id)]
    return create_df(spark, rows, HISTORY_DDL)


def word_list(spark, *words):
    return create_df(
        spark, [(word_id, word, 1) for word_id, word in enumerate(words, 1)], WORD_DDL
    )


def create_feed_df(spark, *lines):
    """Create a feed with a zero-based ``line_id``, repartitioned to force evaluation in tasks."""
    rows = [(line_id, 1, line) for line_id, line in enumerate(lines)]
    return create_df(spark, rows, LINE_DDL).repartition(2)


def feed_line(restaurant_id, review_id, text, rating, published_at):
    fields = ("restaurantId", "reviewId", "text", "rating", "publishedAt")
    return json.dumps(
        dict(zip(fields, (restaurant_id, review_id, text, rating, published_at)))
    )


def write_tables(directory, **tables):
    """Write every warehouse table as Parquet. Omitted tables are written empty."""
    for name, ddl in TABLE_DDLS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), ddl), f"{directory}/{name}.parquet"
        )
    return str(directory)


def connect_duckdb(directory):
    """Return a DuckDB connection with a view for each warehouse table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_DDLS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{directory}/{name}.parquet'")
    return connection


def collect_rows(df):
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC datetimes."""

    def normalize(value):
        is_timestamp = isinstance(value, datetime)
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if is_timestamp
            else value
        )

    table = df.toArrow()
    return sort_rows(
        zip(*([normalize(value) for value in column.to_pylist()] for column in table))
    )


def sort_rows(rows):
    def sort_key(row):
        return [
            (v is not None, round(v, 7) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(df, expected):
    actual = collect_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row)


def read_part_lines(directory):
    """Read the lines of all non-hidden part files under a directory, without Spark."""
    paths = Path(directory).rglob("part-*")
    parts = sorted(
        part for part in paths if "/_" not in f"/{part.relative_to(directory)}"
    )
    return [
        line for part in parts for line in part.read_text("utf-8-sig").split("\n")[:-1]
    ]


def snapshot_files(directory):
    """Map every file under a directory to its size and modification time."""
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in paths}


class SimulatedCrash(BaseException):
    """Simulates a process crash, bypassing any cleanup in ``except Exception`` handlers."""


def fail_before_publishing(monkeypatch, path_fragment, error=SimulatedCrash):
    """Patch ``files.move`` to raise before publishing a path containing ``path_fragment``."""
    original_move = files.move

    def failing_move(spark, source, target):
        if path_fragment in target:
            raise error(target)
        original_move(spark, source, target)

    monkeypatch.setattr(files, "move", failing_move)
