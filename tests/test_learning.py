"""Tests for the ML models. Predictions are evaluated on held-out data."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from platesift.learning.segments import segment_restaurants
from platesift.learning.text_models import with_offence_score, with_predicted_rating
from platesift.learning.topics import get_top_complaint_topics
from platesift.plans import models
from platesift.plans.common_sql import WITH
from platesift.plans.publishing_sql import RESTAURANT_SUMMARY
from tests.awkward_tables import build_edge_case_rows
from tests.support import connect_duckdb, create_df, collect_rows, write_tables

SUMMARY_SCHEMA = (
    "restaurant_id bigint, review_count bigint, average_rating double,"
    " average_review_length bigint, age_average bigint"
)


def test_rating_model_beats_mean_baseline_and_is_saved(spark, medium_tables, tmp_path):
    scored_pdf = models.learn_rating_from_text(
        spark, medium_tables, str(tmp_path)
    ).toPandas()
    ((mean_rating, valid_count),) = (
        connect_duckdb(medium_tables)
        .sql(f"{WITH} SELECT avg(rating), (SELECT count(*) FROM valid) FROM latest")
        .fetchall()
    )
    assert len(scored_pdf) == valid_count
    model_error = np.linalg.norm(scored_pdf.rating - scored_pdf.predicted_rating)
    baseline_error = np.linalg.norm(scored_pdf.rating - mean_rating)
    assert model_error <= 0.85 * baseline_error

    edge_cases_df = create_df(
        spark,
        [(" ",), (" ",), ("qqq 😀",), ("tasty " * 9_000,), (None,)],
        "text string",
    )
    model = PipelineModel.load(f"{tmp_path}/rating_model")
    predictions = [
        row.predicted_rating
        for row in with_predicted_rating(edge_cases_df, model).collect()
    ]
    assert predictions[0] == predictions[1]
    assert all(
        1 <= prediction <= 10
        for prediction in [*predictions, *scored_pdf.predicted_rating]
    )


def test_offence_model_meets_auc_threshold_on_holdout(spark, medium_tables, tmp_path):
    scored_pdf = models.learn_offensive_reviews(
        spark, medium_tables, str(tmp_path)
    ).toPandas()
    holdout_pdf = scored_pdf[scored_pdf.cohort == "test"]
    is_offensive = holdout_pdf.label.astype(bool)
    margins = np.subtract.outer(
        holdout_pdf.score[is_offensive].values, holdout_pdf.score[~is_offensive].values
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.8
    assert scored_pdf.score.between(0, 1).all()

    model = PipelineModel.load(f"{tmp_path}/offence_model")
    assert (
        0
        < with_offence_score(create_df(spark, [(" ",)], "text string"), model)
        .first()
        .score
        < 1
    )


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_tables, tmp_path):
    rows = build_edge_case_rows()
    labels = {}
    for stored_id, is_offensive, verdict_time in sorted(
        (verdict for verdict in rows["review_verdicts"] if None not in verdict),
        key=lambda verdict: verdict[::-1],
    ):
        labels[stored_id] = (
            is_offensive,
            "train" if verdict_time < models.HOLDOUT_START else "test",
        )
    scored = collect_rows(models.learn_offensive_reviews(spark, awkward_tables))
    ids = sorted(row[0] for row in rows["reviews"])
    assert [row[:3] for row in scored] == [
        (n, *labels.get(n, (None, "unlabelled"))) for n in ids
    ]

    rows["review_verdicts"] = [
        (
            stored_id,
            is_offensive != (cohort == "test"),
            models.HOLDOUT_START.replace(year=year),
        )
        for stored_id, (is_offensive, cohort) in labels.items()
        for year in [2030 if cohort == "test" else 2020]
    ]
    rescored = collect_rows(
        models.learn_offensive_reviews(spark, write_tables(tmp_path, **rows))
    )
    assert [row[3] for row in rescored] == pytest.approx(
        [row[3] for row in scored], abs=1e-6
    )


def test_models_handle_missing_training_data(spark, tmp_path):
    rows = build_edge_case_rows()
    unrated = [(*row[:4], None, *row[5:]) for row in rows["reviews"]]
    tables = write_tables(tmp_path, reviews=unrated, review_lines=rows["review_lines"])
    assert {
        row[2] for row in collect_rows(models.learn_rating_from_text(spark, tables))
    } == {5.5}
    assert {
        row[3] for row in collect_rows(models.learn_offensive_reviews(spark, tables))
    } == {0.5}
    assert models.restaurant_segments(spark, tables).isEmpty()
    assert models.complaint_topics(spark, tables).isEmpty()


def test_restaurants_are_assigned_to_nearest_centroid(spark, medium_tables):
    summary_pdf = connect_duckdb(medium_tables).sql(RESTAURANT_SUMMARY).df().dropna()
    segments_pdf = summary_pdf.merge(
        models.restaurant_segments(spark, medium_tables).toPandas(), how="outer"
    )
    segments_pdf["volume"] = np.log(segments_pdf.review_count)
    features = segments_pdf[
        ["volume", "average_rating", "average_review_length", "age_average"]
    ].values
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = [
        scaled_features[segments_pdf.segment == segment].mean(axis=0)
        for segment in range(5)
    ]
    distances = np.linalg.norm(scaled_features[:, None] - np.array(centroids), axis=2)
    assert segments_pdf.distance.values == pytest.approx(
        distances[segments_pdf.index, segments_pdf.segment], abs=1e-6
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98


@pytest.mark.parametrize("distinct", [1, 3, 5, 40])
def test_segments_are_non_empty_and_independent_of_row_order(spark, distinct):
    rows = [(n, 3, 7.1, 10 + min(n, distinct - 1) ** 3, 5) for n in range(200)]
    first, second = (
        collect_rows(
            segment_restaurants(
                create_df(spark, input_rows, SUMMARY_SCHEMA).repartition(num_partitions)
            )
        )
        for input_rows, num_partitions in [(rows, 1), (rows[::-1], 3)]
    )
    assert [row[:2] for row in first] == [row[:2] for row in second]
    assert len({row[1] for row in first}) == min(distinct, 5)


def test_recovers_synthetic_complaint_topics(spark):
    """Each restaurant has one synthetic complaint; its top topic must use that vocabulary."""
    vocabularies = {
        1: "cold stale soggy burnt",
        2: "rude slow curt absent",
        3: "loud dirty damp dark",
    }
    rng = random.Random(1)
    rows = [(4, 1.0, "the *****"), (4, None, "rude"), (5, 2.0, " ")]
    for restaurant_id, words in vocabularies.items():
        for _ in range(100):
            complaint = " ".join(rng.sample(words.split(), 3))
            rows.append((restaurant_id, 2.0, f"the place was {complaint}"))
            rows.append((restaurant_id, 9.0, "the place was lovely"))
    current_df = create_df(
        spark, rows, "restaurant_id bigint, rating double, text string"
    )

    top_topics = {
        r.restaurant_id: r
        for r in get_top_complaint_topics(current_df, per_restaurant=1).collect()
    }
    assert (top_topics[4].topic, top_topics[4].review_count, top_topics[5].topic) == (
        None,
        1,
        None,
    )
    for restaurant_id, words in vocabularies.items():
        assert set(top_topics[restaurant_id].topic_words.split(", ")[:3]) <= set(
            words.split()
        )
        assert "place" not in top_topics[restaurant_id].topic_words


def test_finds_rare_word_topic_among_thousands_of_more_frequent_words(spark):
    word_groups = [range(n % 52, 5_200, 52) for n in range(52 * 9)]
    rows = [
        (1, 2.0, " ".join(f"Soup tasted w{word}." for word in words))
        for words in word_groups
    ]
    rows += [(2, 2.0, "kylmä kova kuiva")] * 8 + [(1, 9.0, "soup tasted ok")]
    current_df = create_df(
        spark, rows, "restaurant_id bigint, rating double, text string"
    )
    (rare_topic,) = (
        get_top_complaint_topics(current_df, topics=2)
        .where("restaurant_id = 2")
        .collect()
    )
    assert (rare_topic.review_count, rare_topic.topic_words) == (
        8,
        "kova, kuiva, kylmä",
    )


def test_sample_complaint_topics_have_distinct_labels_without_stop_words(
    spark, medium_tables
):
    rows = models.complaint_topics(spark, medium_tables).collect()
    labels = {row.topic_words for row in rows if row.topic is not None}
    words = [word for label in labels for word in label.split(", ")]
    assert len(labels) >= 4 and len(words) == len(set(words))
    assert not {"this", "such", "ll"} & set(words)
    assert all(0 < row.review_share <= 1 and row.place <= 3 for row in rows)
