"""Convert reviews and summaries to and from the JSON Lines records that consumers receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from platesift.model import FEED_FIELDS

REVIEW_RECORD_DDL = "restaurantId bigint, reviewId bigint, text string, rating double, publishedAt string"
SUMMARY_RECORD_DDL = (
    "restaurantId bigint, reviewCount bigint, averageRating double, averageReviewLength bigint,"
    " reviewAge struct<oldest: bigint, newest: bigint, average: bigint>"
)

_SUMMARY_FIELDS = {
    "restaurantId": "restaurant_id",
    "reviewCount": "review_count",
    "averageRating": "average_rating",
    "averageReviewLength": "average_review_length",
}
_AGE_FIELDS = {"oldest": "age_oldest", "newest": "age_newest", "average": "age_average"}


def json_writer(records_df: DataFrame) -> DataFrameWriter:
    """Return a JSON Lines writer that writes explicit nulls, so every record has every field."""
    return records_df.write.format("json").option("ignoreNullFields", "false")


def to_review_records(reviews_df: DataFrame, *extra_cols: str) -> DataFrame:
    return reviews_df.selectExpr(
        *(f"{column} AS {field}" for field, column in FEED_FIELDS.items()), *extra_cols
    )


def from_review_records(records_df: DataFrame) -> DataFrame:
    return records_df.withColumnsRenamed(FEED_FIELDS)


def to_summary_records(summary_df: DataFrame, *extra_cols: str) -> DataFrame:
    age_struct = F.struct(
        *(F.col(column).alias(field) for field, column in _AGE_FIELDS.items())
    )
    summary_cols = (
        F.col(column).alias(field) for field, column in _SUMMARY_FIELDS.items()
    )
    return summary_df.select(*summary_cols, age_struct.alias("reviewAge"), *extra_cols)


def from_summary_records(records_df: DataFrame) -> DataFrame:
    age_cols = {
        column: F.col(f"reviewAge.{field}") for field, column in _AGE_FIELDS.items()
    }
    return (
        records_df.withColumnsRenamed(_SUMMARY_FIELDS)
        .withColumns(age_cols)
        .drop("reviewAge")
    )
