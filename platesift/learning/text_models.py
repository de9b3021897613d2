"""Linear models that score a review using only its unmasked text.

Feature hashing avoids building a vocabulary and needs no special handling for unseen words. Feature
vectors are L2-normalised, so long reviews carry no more weight than short ones.
"""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.functions.sql_text import quote
from platesift.functions.text import WORD_PATTERN
from platesift.runtime import checkpoint

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0

_NUM_HASH_FEATURES = 2**16
_TRAINING_PARAMS = {
    "regParam": 1e-4,
    "maxIter": 20,
    "standardization": False,
    "labelCol": "_target",
}

_WORDS_SQL = f"regexp_extract_all(lower(coalesce(text, '')), {quote(WORD_PATTERN)}, 0)"


def train_rating_model(reviews_df: DataFrame) -> PipelineModel:
    """Train a ridge regression to predict ``rating`` from ``text``, excluding unrated rows."""
    midpoint = (LOWEST_RATING + HIGHEST_RATING) / 2
    return _train(reviews_df, "rating", LinearRegression(**_TRAINING_PARAMS), midpoint)


def with_predicted_rating(reviews_df: DataFrame, model: PipelineModel) -> DataFrame:
    clamped_rating = F.greatest(
        F.lit(LOWEST_RATING), F.least(F.lit(HIGHEST_RATING), "prediction")
    )
    return model.transform(reviews_df).select(
        *reviews_df.columns, clamped_rating.alias("predicted_rating")
    )


def train_offence_model(reviews_df: DataFrame) -> PipelineModel:
    """Train a logistic regression to predict the boolean ``label`` from ``text``."""
    return _train(reviews_df, "label", LogisticRegression(**_TRAINING_PARAMS), 0.5)


def with_offence_score(reviews_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the estimated probability that a moderator finds the review offensive."""
    scored_df = model.transform(reviews_df)
    is_trained = "probability" in scored_df.columns
    score = (
        vector_to_array(F.col("probability"))[1] if is_trained else F.col("prediction")
    )
    return scored_df.select(*reviews_df.columns, score.alias("score"))


def _train(
    reviews_df: DataFrame,
    label_column: str,
    estimator: Estimator,
    default_prediction: float,
) -> PipelineModel:
    """Fit the estimator, or return a constant model if there are fewer than two distinct labels."""
    stages = [
        SQLTransformer(statement=f"SELECT *, {_WORDS_SQL} AS _terms FROM __THIS__"),
        HashingTF(
            inputCol="_terms",
            outputCol="_present",
            binary=True,
            numFeatures=_NUM_HASH_FEATURES,
        ),
        Normalizer(inputCol="_present", outputCol="features"),
    ]
    labelled_df = reviews_df.select(
        "text", F.col(label_column).cast("double").alias("_target")
    ).dropna()
    training_df = checkpoint(
        PipelineModel(stages).transform(labelled_df).select("features", "_target")
    )
    min_label, max_label = training_df.agg(F.min("_target"), F.max("_target")).first()
    if min_label == max_label:
        prediction = default_prediction if min_label is None else min_label
        constant_predictor = SQLTransformer(
            statement=f"SELECT *, {prediction}D AS prediction FROM __THIS__"
        )
        return PipelineModel([constant_predictor])
    return PipelineModel([*stages, estimator.fit(training_df)])
