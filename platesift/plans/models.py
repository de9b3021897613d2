"""Jobs that train and apply machine learning models on the stored reviews."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.functions.instants import instant
from platesift.learning import text_models
from platesift.learning.segments import segment_restaurants
from platesift.learning.topics import get_top_complaint_topics
from platesift.operators.moderation import current_reviews
from platesift.operators.policy_audit import get_latest_verdicts, join_verdicts
from platesift.operators.summaries import summarise_restaurants
from platesift.operators.validation import get_valid_reviews
from platesift.operators.versions import latest_version
from platesift.plans.defaults import REPORTING_POLICY
from platesift.policy import Policy
from platesift.runtime import new_workspace
from platesift.sources import files
from platesift.sources.warehouse import Warehouse

# Verdicts at or after this timestamp are held out to evaluate the model on unseen data.
HOLDOUT_START = datetime(2023, 11, 1, tzinfo=timezone.utc)


def learn_rating_from_text(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Train a rating model on stored texts to detect incoming ratings that contradict their text.

    The model is saved as ``rating_model``, then reloaded to score the feed. Returns the actual and
    predicted rating for each valid line.
    """
    model_path = f"{workspace or new_workspace(spark, 'rating-model')}/rating_model"
    warehouse = Warehouse(spark, data_dir)
    training_data = latest_version(warehouse.reviews)
    files.publish(
        spark,
        model_path,
        lambda path: text_models.train_rating_model(training_data).save(path),
    )
    scored = text_models.with_predicted_rating(
        get_valid_reviews(warehouse.feed), PipelineModel.load(model_path)
    )
    return scored.select("line_id", "rating", "predicted_rating")


def learn_offensive_reviews(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Train a classifier on moderator verdicts to detect offensive reviews the word list misses.

    The model is saved as ``offence_model``. Returns every stored row with its ``score``, its
    ``label`` if it has one, and its ``cohort``: 'train', 'test' for held-out verdicts, or
    'unlabelled'.
    """
    model_path = f"{workspace or new_workspace(spark, 'offence-model')}/offence_model"
    warehouse = Warehouse(spark, data_dir)
    labels = get_latest_verdicts(warehouse.verdicts)
    is_train = F.col("decided_at") < instant(holdout_start)
    training_data = join_verdicts(warehouse.reviews, labels.filter(is_train))
    files.publish(
        spark,
        model_path,
        lambda path: text_models.train_offence_model(training_data).save(path),
    )

    cohort = F.when(is_train, "train").when(~is_train, "test").otherwise("unlabelled")
    return (
        text_models.with_offence_score(
            warehouse.reviews, PipelineModel.load(model_path)
        )
        .join(labels, "id", "left")
        .select("id", "label", cohort.alias("cohort"), "score")
    )


def restaurant_segments(
    spark: SparkSession, data_dir: str, policy: Policy = REPORTING_POLICY
) -> DataFrame:
    """Cluster the rated restaurants into five segments for peer comparison.

    The features are review volume, rating, review length and review age. Returns each restaurant's
    ``segment`` and its ``distance`` from the cluster centroid.
    """
    warehouse = Warehouse(spark, data_dir)
    current = current_reviews(warehouse.reviews, warehouse.words)
    return segment_restaurants(summarise_restaurants(current, policy))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from low-rated reviews and report the top topics for each restaurant.

    Returns up to three topics per restaurant, each with its top terms, review count and share of
    the restaurant's low-rated reviews.
    """
    warehouse = Warehouse(spark, data_dir)
    return get_top_complaint_topics(current_reviews(warehouse.reviews, warehouse.words))
