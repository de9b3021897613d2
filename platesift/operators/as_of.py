"""Point-in-time queries over the review history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.functions.instants import instant
from platesift.model import REVIEW_KEY
from platesift.operators.joins import build_key_filter, salted_join
from platesift.operators.ordered_groups import OrderedGroups, RunningAggregate
from platesift.operators.versions import (
    latest_version,
    build_version_timeline,
    with_published_ts,
)
from platesift.runtime import checkpoint

_LOOKUP_RESULT_COLUMNS = ("version_no", "text", "rating", "valid_from", "valid_to")


def get_reviews_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest version of each review published at or before ``as_of``."""
    return latest_version(
        with_published_ts(history).filter(F.col("published_ts") <= instant(as_of))
    )


def join_versions_as_of(history: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each ``(lookup_id, restaurant_id, review_id, as_of)`` to the version valid at that time.

    Lookups and versions are merged in time order, and each lookup takes the latest preceding
    version. This avoids a many-to-many join, so the cost per review is the sum of its versions and
    lookups rather than their product. Texts are fetched afterwards, for matched versions only. A
    lookup with a null key or timestamp, or for a review not yet published, gets null results.
    """
    is_complete = F.expr(
        "restaurant_id IS NOT NULL AND review_id IS NOT NULL AND as_of IS NOT NULL"
    )
    valid_lookups = lookups.filter(is_complete)
    keys = checkpoint(valid_lookups.select(*REVIEW_KEY).distinct())
    filtered_history = history.select("id", *REVIEW_KEY, "published_at").transform(
        build_key_filter(keys, REVIEW_KEY)
    )
    version_events = build_version_timeline(filtered_history).selectExpr(
        *REVIEW_KEY,
        "struct(published_ts AS instant, false AS asks, 0L AS lookup_id) AS event",
        "struct(version_no, id, published_ts AS valid_from, valid_to) AS version",
    )
    lookup_events = valid_lookups.selectExpr(
        *REVIEW_KEY, "struct(as_of AS instant, true AS asks, lookup_id) event"
    )
    events = checkpoint(
        version_events.unionByName(lookup_events, allowMissingColumns=True)
    )
    lookup_results = checkpoint(
        OrderedGroups(events, REVIEW_KEY, "event")
        .with_running(events, {"found": RunningAggregate(F.max, F.col("version"))})
        .filter("event.asks")
        .selectExpr("event.lookup_id", *REVIEW_KEY, "event.instant AS as_of", "found.*")
    )

    matched = lookup_results.filter("id IS NOT NULL")
    contents = history.select("id", "text", "rating").transform(
        build_key_filter(matched, ["id"])
    )
    return (
        salted_join(matched, contents, ["id"], "inner")
        .unionByName(lookup_results.filter("id IS NULL"), allowMissingColumns=True)
        .unionByName(lookups.filter(~is_complete), allowMissingColumns=True)
        .select("lookup_id", *REVIEW_KEY, "as_of", *_LOOKUP_RESULT_COLUMNS)
    )
