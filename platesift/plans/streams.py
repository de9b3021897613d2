"""Streaming jobs that replay a table in several batches, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.functions.text import mask_count
from platesift.plans.defaults import REPORTING_POLICY, output_paths
from platesift.plans.runs import read_published_metrics
from platesift.policy import Policy
from platesift.runtime import new_workspace
from platesift.sources.warehouse import Warehouse
from platesift.streaming import feeds, reviews
from platesift.streaming.replay import replay_lines, replay_rows


def stream_process_reviews(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Run the full pipeline on top of the stored history whenever feed files arrive.

    Returns each restaurant's summary from the last run, with its processed and discarded counts.
    """
    workspace = workspace or new_workspace(spark, "continuous-runs")
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.open_store(f"{workspace}/store")
    job = feeds.ContinuousRuns(
        store,
        workspace,
        *output_paths(workspace),
        policy=policy,
        fixed_clock=True,
        compressed=True,
    )
    replay_lines(job, warehouse.feed)
    return read_published_metrics(spark, store.runs.last())


def stream_validate_feed(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Route incoming lines to the valid output or quarantine, and maintain running counts.

    Returns each run's line counts by ``outcome``: 'valid', or the first rejection reason.
    """
    job = feeds.FeedValidation(
        spark, workspace or new_workspace(spark, "feed-validation")
    )
    replay_rows(job, Warehouse(spark, data_dir).feed, "line_id")
    return job.counts()


def stream_new_versions(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Deduplicate the stream so that consumers receive each review version only once.

    Returns the table of valid lines whose version was not previously stored or streamed.
    """
    warehouse = Warehouse(spark, data_dir)
    workspace = workspace or new_workspace(spark, "new-versions")
    job = feeds.NewVersions(spark, workspace, warehouse.reviews)
    replay_rows(job, warehouse.feed, "line_id")
    return job.table.read()


def stream_offensive_alerts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Alert moderators once per review, the first time it is flagged as offensive.

    Returns the alerts table, with each alert's line ID, masked text and swear word ratio.
    """
    workspace = workspace or new_workspace(spark, "offensive-alerts")
    warehouse = Warehouse(spark, data_dir)
    job = feeds.OffensiveAlerts(spark, workspace, warehouse.words, policy)
    replay_rows(job, warehouse.feed, "line_id")
    return job.table.read()


def stream_lexicon_updates(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = REPORTING_POLICY,
    workspace: str | None = None,
) -> DataFrame:
    """Incrementally mask the stored reviews whenever word list files arrive.

    Returns each restaurant's review, mask and offensive review counts after all entries have been
    applied.
    """
    workspace = workspace or new_workspace(spark, "lexicon-updates")
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.open_store(f"{workspace}/store")
    store.refresh_current()
    replay_lines(feeds.LexiconUpdates(store, workspace), warehouse.word_lines)
    return (
        store.current.read()
        .groupBy("restaurant_id")
        .agg(
            F.count("*").alias("review_count"),
            F.sum(mask_count(F.col("text"))).alias("mask_count"),
            F.count_if(policy.is_offensive()).alias("offensive_count"),
        )
    )


def stream_latest_version(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain a table of latest versions from a stream of new reviews, edits and stale versions.

    Returns the table, with the number of rows received for each review.
    """
    job = reviews.LatestReviewSink(
        spark, workspace or new_workspace(spark, "latest-versions")
    )
    replay_rows(job, Warehouse(spark, data_dir).reviews, "id")
    return job.versions()


def stream_restaurant_ratings(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain running review counts and average ratings. An edit retracts the previous rating.

    Returns each restaurant's final metrics.
    """
    job = reviews.RestaurantRatings(
        spark, workspace or new_workspace(spark, "live-ratings")
    )
    replay_rows(job, Warehouse(spark, data_dir).reviews.drop("text"), "id")
    return job.ratings()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Count the versions published per restaurant and day, including arbitrarily late data.

    Edits count on their publication date; duplicates are ignored. Returns daily counts and average ratings.
    """
    job = reviews.DailyActivitySink(
        spark, workspace or new_workspace(spark, "daily-activity")
    )
    replay_rows(job, Warehouse(spark, data_dir).reviews.drop("text"), "id")
    return job.activity()


def stream_review_bursts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Detect review bombing by sessionising each restaurant's low ratings with a one-hour gap.

    Returns each burst of at least five reviews, with its first and last timestamps.
    """
    job = reviews.ReviewBurstSink(
        spark, workspace or new_workspace(spark, "review-bursts")
    )
    replay_rows(job, Warehouse(spark, data_dir).reviews.drop("text"), "id")
    return job.table.read()
