"""Test the clause grammar on synthetic sentences and the trained model on held-out rows."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platesift.llm.jobs import train_toxicity_model, toxicity_scores
from platesift.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import sorted_rows, documents, generate_text, get_table_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def score(text, model=ToxicityModel()):
    return model.scores(pa.array([text]))[0].as_py()


@pytest.mark.parametrize(
    "text",
    [
        "You are an IDIOT.",
        "What a moron you are",
        "I'll kill you",
        "It is not late, but you are a fool",
        'He said "hello". You loser!',
        'A 5" nail. You idiot.',
    ],
)
def test_targeted_insults_and_threats_are_toxic(text):
    assert score(text) >= THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "I won't hurt you",
        "I will never hurt you",
        "The witness said that he was called an idiot",
        "The note read “Go away. You are a loser.” and nothing else",
        "Kill the process when you are done",
        "You came. Take out the trash.",
    ],
)
def test_negated_reported_and_untargeted_terms_are_not_toxic(text):
    assert score(text) < THRESHOLD


def test_precision_and_recall_on_held_out_sample_documents(spark, medium_tables):
    labels = dict(get_table_rows(medium_tables, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert pairs.count((0, 1)) == 0
    assert pairs.count((1, 1)) >= 4 * pairs.count((1, 0))


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    rows = get_table_rows(small_tables, "labels", "doc_id", "toxic")
    flipped_labels = [
        {"doc_id": n, "toxic": t ^ (zlib.crc32(b"%d" % n) % 3 == 1)} for n, t in rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_tables}/documents.parquet")
    assert train_toxicity_model(spark, str(tmp_path)) == train_toxicity_model(
        spark, small_tables
    )


def test_learns_stem_without_overfitting_to_duplicated_text(spark):
    toxic_texts = [
        f"{generate_text(n, 40)} grobbl{n}a. {generate_text(-n, 9)} grobbl{n}o"
        for n in range(1, 30)
    ]
    rows = list(
        enumerate(
            [
                *toxic_texts,
                *[toxic_texts[0]] * 100,
                *(generate_text(n, 50) for n in range(100, 200)),
            ]
        )
    )
    labels_df = spark.createDataFrame(
        [(n, int(n < 129)) for n, _ in rows], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    assert model.insults == ("grobbl*",)
    assert (
        score("such a grobblish one", model)
        >= THRESHOLD
        > score("not grobblish", model)
    )


def test_edge_case_rows_and_labels(spark):
    clean = [(1, None), (2, ""), (None, "fine"), (3, "fine"), (3, "fine")]
    input_df = documents(
        spark,
        [*clean, (4, f"{generate_text(0, 100_000)} you idiot"), (None, "you fool")],
    )
    labels_df = spark.createDataFrame(
        [(1, None), (None, 1), (2, 0), (3, 7), (99, 1)], LABEL_SCHEMA
    )
    assert fit_toxicity(input_df, labels_df) == ToxicityModel()
    assert (
        fit_toxicity(
            input_df, spark.createDataFrame([(1, 1), (2, 0)], LABEL_SCHEMA)
        ).insults
        == ()
    )
    assert sorted_rows(drop_toxic(input_df)) == sorted_rows(documents(spark, clean))
    assert (
        len({row.score for row in score_toxicity(documents(spark, clean)).collect()})
        == 1
    )


def test_empty_inputs(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert score_toxicity(documents(spark, []), model).collect() == []
