"""Streaming jobs that consume accepted reviews, which arrive in ``id`` order."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.functions.arithmetic import (
    RATING_SUM_COLUMNS,
    RATING_SUMS_SCHEMA,
    mean_from_sums,
    rating_terms,
    unrounded_mean_from_sums,
)
from platesift.functions.instants import utc_day
from platesift.model import REVIEW_KEY, REVIEW_DDL, VERSION_KEY
from platesift.operators.bursts import (
    changed_stretches,
    aggregate_low_ratings_by_hour,
    recompute_bursts,
)
from platesift.operators.joins import build_key_filter
from platesift.operators.periods import Periods
from platesift.operators.versions import with_published_ts
from platesift.runtime import cached
from platesift.sources.tables import KeyedTable, Table
from platesift.streaming.job import StatefulDedupeJob, StreamJob

_KEY_DDL = "restaurant_id bigint, review_id bigint"
_INITIAL_MARGIN_HOURS = 48
_TOTAL_COLUMNS = ("counted", *RATING_SUM_COLUMNS)
_TOTALS_DDL = f"counted bigint, {RATING_SUMS_SCHEMA}"


class LatestReviewSink(StatefulDedupeJob):
    """Upserts each review's latest version into ``table`` and tracks its count of received rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/latest", f"{REVIEW_DDL}, id bigint", REVIEW_KEY
        )
        ddl = f"{_KEY_DDL}, arrivals bigint"
        self._arrivals = KeyedTable(spark, f"{path}/arrivals", ddl, REVIEW_KEY)

    def entrants(self, stream_df: DataFrame) -> DataFrame:
        return with_published_ts(stream_df)

    def standings(self, candidates_df: DataFrame) -> DataFrame:
        return candidates_df.groupBy(*REVIEW_KEY).agg(
            _latest_version_arrival(), F.count("*").alias("arrivals")
        )

    def record(self, deduped_df: DataFrame, state_df: DataFrame, label: str) -> None:
        self._arrivals.upsert(state_df, label)
        self.table.upsert(deduped_df, label)

    def versions(self) -> DataFrame:
        """Return the latest version of each review with its ``arrivals`` count."""
        return self.table.read().join(self._arrivals.read(), list(REVIEW_KEY))


class RestaurantRatings(StatefulDedupeJob):
    """Maintains each restaurant's review count and mean rating; an edit retracts the old rating.

    Each micro-batch commits only the restaurants that it changes, as one version of ``table``.

    The state store distinguishes new reviews, edits and stale rows, so only edits need a lookup.
    Current ratings are sorted by the ID of their review's first row, and a micro-batch scans only
    the ID ranges that contain its edited reviews.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        ddl = "first_id bigint, rating double"
        self._held = KeyedTable(spark, f"{path}/held", ddl, ["first_id"])
        ddl = f"restaurant_id bigint, {_TOTALS_DDL}"
        self.table = KeyedTable(spark, f"{path}/totals", ddl, ["restaurant_id"])

    def entrants(self, stream_df: DataFrame) -> DataFrame:
        return with_published_ts(stream_df).select("id", *VERSION_KEY, "rating")

    def standings(self, candidates_df: DataFrame) -> DataFrame:
        return candidates_df.groupBy(*REVIEW_KEY).agg(
            _latest_version_arrival(), F.min("id").alias("first_id")
        )

    def record(self, deduped_df: DataFrame, state_df: DataFrame, label: str) -> None:
        first_ids_df = state_df.selectExpr("winner AS id", "first_id")
        with cached(
            deduped_df.select("id", "restaurant_id", "rating").join(first_ids_df, "id")
        ) as changes_df:
            edits_df = changes_df.filter("id != first_id").select(
                "restaurant_id", "first_id"
            )
            added_df = changes_df.select(
                "restaurant_id", *_rating_delta_columns("rating")
            )
            retracted_df = self._replaced(edits_df).select(
                "restaurant_id", *_rating_delta_columns("rating", -1)
            )
            # Upsert totals first: until the stored ratings change, a retry computes the same deltas.
            _upsert_totals(self.table, added_df.union(retracted_df), label)
            self._held.upsert(changes_df, label)

    def _replaced(self, edits_df: DataFrame) -> DataFrame:
        """Return the edits to reviews that were already counted, each with its previous rating."""
        id_ranges = Periods.around(edits_df, F.col("first_id"))
        return (
            self._held.near(edits_df)
            .filter(id_ranges.hold("first_id"))
            .join(edits_df, "first_id")
        )

    def ratings(self, since: int | None = None) -> DataFrame:
        """Return ratings for all restaurants, or only those changed since a ``table`` version."""
        totals_df = (
            self.table.read() if since is None else self.table.changed_since(since)
        )
        return totals_df.select(
            "restaurant_id",
            F.col("counted").alias("review_count"),
            mean_from_sums().alias("average_rating"),
        )


class DailyActivitySink(StatefulDedupeJob):
    """Maintains the version count and mean rating per restaurant and publication date.

    The totals are sorted by date, and a micro-batch scans only the ranges around its own dates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        ddl = f"restaurant_id bigint, published_on date, {_TOTALS_DDL}"
        self.table = KeyedTable(
            spark, f"{path}/totals", ddl, ["published_on", "restaurant_id"]
        )

    def entrants(self, stream_df: DataFrame) -> DataFrame:
        return with_published_ts(stream_df).select("id", *VERSION_KEY, "rating")

    def standings(self, candidates_df: DataFrame) -> DataFrame:
        return candidates_df.groupBy(*VERSION_KEY).agg(F.min("id").alias("winner"))

    def record(self, deduped_df: DataFrame, state_df: DataFrame, label: str) -> None:
        published_on = utc_day(F.col("published_ts")).alias("published_on")
        added_df = deduped_df.select(
            "restaurant_id", published_on, *_rating_delta_columns("rating")
        )
        date_ranges = Periods.of(added_df, F.unix_date("published_on"))
        _upsert_totals(
            self.table,
            added_df,
            label,
            date_ranges.hold("published_on", F.date_from_unix_date),
        )

    def activity(self) -> DataFrame:
        """Return the current version count and mean rating per restaurant and date."""
        return self.table.read().select(
            "restaurant_id",
            "published_on",
            F.col("counted").alias("version_count"),
            unrounded_mean_from_sums().alias("average_rating"),
        )


class ReviewBurstSink(StreamJob):
    """Maintains bursts of low ratings in ``table``. Rows may arrive in any order.

    A late row can extend a burst or merge two, so every session window that a micro-batch affects
    is recomputed, and the restaurant's list of bursts is replaced. Bursts never shrink, so a list
    never has to be replaced by an empty one.

    The hourly aggregates are sorted by hour, and a micro-batch scans only the hours around its own.
    If a session reaches the edge of the scanned range, the scan is repeated with a wider margin.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_rating: float = 3,
        min_reviews: int = 5,
    ) -> None:
        super().__init__(spark, path)
        self._max_rating = max_rating
        self._min_reviews = min_reviews
        common_ddl = (
            "restaurant_id bigint, first_published timestamp, last_published timestamp"
        )
        hourly_ddl = f"{common_ddl}, review_id bigint, hour bigint"
        self._sightings = Table(
            spark, f"{path}/sightings", hourly_ddl, ["hour", "restaurant_id"]
        )
        self.table = KeyedTable(
            spark,
            f"{path}/bursts",
            f"{common_ddl}, review_count bigint",
            ["restaurant_id"],
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._sightings.append(
            aggregate_low_ratings_by_hour(batch_df, self._max_rating), label
        )
        new_hourly_df = self._sightings.appended(label)
        hour_ranges = Periods.of(new_hourly_df, F.col("hour"))
        affected_keys_df = new_hourly_df.select("restaurant_id").distinct()
        hourly_df = self._sightings.read().transform(
            build_key_filter(affected_keys_df, ["restaurant_id"])
        )
        existing_bursts_df = self.table.near(affected_keys_df)
        for margin in (_INITIAL_MARGIN_HOURS * 16**attempt for attempt in count()):
            in_range_df = hourly_df.filter(hour_ranges.widened(margin).hold("hour"))
            with cached(changed_stretches(in_range_df, new_hourly_df)) as sessions_df:
                if sessions_df.filter(
                    ~hour_ranges.widened(margin - 1).hold("hour")
                ).isEmpty():
                    bursts_df = recompute_bursts(
                        existing_bursts_df, in_range_df, sessions_df, self._min_reviews
                    )
                    self.table.upsert(bursts_df, label)
                    return


def _latest_version_arrival() -> Column:
    """Return an aggregate for the latest published row's ``id``, breaking ties by lowest ``id``."""
    latest = F.max(F.struct("published_ts", F.bitwise_not("id").alias("rank")))
    return F.bitwise_not(latest["rank"]).alias("winner")


def _rating_delta_columns(rating_col: str, sign: int = 1) -> list[Column]:
    """Return the columns holding one row's signed contribution to the running totals."""
    terms = (F.lit(1), *rating_terms(rating_col).values())
    return [
        (term if sign > 0 else -term).alias(name)
        for term, name in zip(terms, _TOTAL_COLUMNS)
    ]


def _upsert_totals(
    table: KeyedTable,
    deltas_df: DataFrame,
    label: str,
    scan_filter: Column | str = "true",
) -> None:
    """Upsert the totals changed by the deltas. ``scan_filter`` must match every affected row."""
    sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    has_changed = " OR ".join(f"{name} != 0" for name in _TOTAL_COLUMNS)
    with cached(
        deltas_df.groupBy(table.keys).agg(*sums).filter(has_changed)
    ) as net_deltas_df:
        existing_df = (
            table.near(net_deltas_df)
            .filter(scan_filter)
            .join(net_deltas_df, table.keys, "left_semi")
        )
        table.upsert(
            existing_df.unionByName(net_deltas_df).groupBy(table.keys).agg(*sums), label
        )
