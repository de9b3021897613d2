"""Derived tables that are updated incrementally instead of being rebuilt from the full history.

Audit columns record which merge inserted each row and which last changed it, so consumers can read
only the changes made by a given merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.model import REVIEW_KEY, REVIEW_DDL, SUMMARY_METRICS
from platesift.operators.moderation import moderate
from platesift.operators.summaries import summarise_restaurants
from platesift.operators.versions import latest_version, filter_new_or_updated
from platesift.policy import Policy
from platesift.runtime import cached
from platesift.sources.tables import KeyedTable

_AUDIT_SCHEMA = "inserted_by string, changed_by string"


def merge_outcome(label: str) -> Column:
    """Classify each row as 'inserted', 'updated' or 'unchanged' by the merge with this label."""
    return (
        F.when(F.col("inserted_by") == label, "inserted")
        .when(F.col("changed_by") == label, "updated")
        .otherwise("unchanged")
    )


def _with_audit_columns(changes_df: DataFrame, label: str) -> DataFrame:
    inserted_by = F.coalesce("replaced.inserted_by", F.lit(label))
    return changes_df.withColumns(
        {"inserted_by": inserted_by, "changed_by": F.lit(label)}
    )


class LatestReviews:
    """A stored table with the latest version of each review, unmasked."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{REVIEW_DDL}, published_ts timestamp, {_AUDIT_SCHEMA}"
        self.table = KeyedTable(spark, path, schema, REVIEW_KEY)

    def merge(self, reviews_df: DataFrame, label: str, arrival: str = "id") -> None:
        """Upsert new reviews and newer versions, ignoring stale and redelivered rows."""
        _upsert_latest_versions(self.table, latest_version(reviews_df, arrival), label)


class RestaurantSummaries:
    """A stored per-restaurant summary table for one word list and one policy.

    A companion table holds metrics for each current review. An edit can supersede a restaurant's
    oldest review, which a running aggregate cannot retract, so affected restaurants are
    re-aggregated from those metrics. Stored review text is never reread or masked again.
    """

    def __init__(
        self, spark: SparkSession, path: str, words: DataFrame, policy: Policy
    ) -> None:
        self._words = words
        self._policy = policy
        self._measures = KeyedTable(
            spark,
            f"{path}/measures",
            "restaurant_id bigint, review_id bigint, published_ts timestamp, rating double,"
            f" ratio_pct bigint, review_length bigint, {_AUDIT_SCHEMA}",
            REVIEW_KEY,
        )
        self.table = KeyedTable(
            spark,
            f"{path}/summary",
            "restaurant_id bigint, review_count bigint, average_rating double,"
            " average_review_length bigint, age_oldest bigint, age_newest bigint,"
            f" age_average bigint, {_AUDIT_SCHEMA}",
            ["restaurant_id"],
        )

    def merge(self, reviews_df: DataFrame, label: str, arrival: str = "id") -> None:
        """Merge unmasked reviews and upsert the summaries of restaurants whose metrics change."""
        if self.table.has(label):
            return
        review_metrics_df = moderate(
            latest_version(reviews_df, arrival), self._words
        ).drop("text")
        _upsert_latest_versions(self._measures, review_metrics_df, label)

        affected_df = self._measures.read()
        if self.table.version():
            changed_ids_df = affected_df.filter(F.col("changed_by") == label).select(
                "restaurant_id"
            )
            affected_df = self._measures.near(
                changed_ids_df.distinct(), ["restaurant_id"]
            )
        metrics = F.struct(*SUMMARY_METRICS)
        existing_row = F.struct(metrics.alias("figures"), "inserted_by").alias(
            "replaced"
        )
        changes_df = (
            summarise_restaurants(affected_df, self._policy)
            .join(
                self.table.read().select("restaurant_id", existing_row),
                "restaurant_id",
                "left",
            )
            .filter(~metrics.eqNullSafe(F.col("replaced.figures")))
        )
        self.table.upsert(_with_audit_columns(changes_df, label), label)


def _upsert_latest_versions(
    table: KeyedTable, latest_df: DataFrame, label: str
) -> None:
    if not table.version():
        label_col = F.lit(label)
        table.replace(
            latest_df.withColumns({"inserted_by": label_col, "changed_by": label_col}),
            label,
        )
    elif not table.has(label):
        with cached(latest_df) as incoming_df:
            changes_df = filter_new_or_updated(
                incoming_df, table.near(incoming_df), "inserted_by"
            )
            table.upsert(_with_audit_columns(changes_df, label), label)
