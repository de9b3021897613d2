"""Test retrieval against exhaustive BM25, and leak detection on injected benchmark items."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from platesift.llm.bm25 import ItemIndex, build_item_postings
from platesift.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    split_items,
)
from platesift.llm.jobs import contaminated_documents
from tests.llm.support import (
    sorted_rows,
    documents,
    edited,
    generate_text,
    get_table_rows,
)

BENCHMARK_SCHEMA = "item_id long, question string, answer string"
QUESTION = generate_text(1, 30)
ANSWER = generate_text(2, 8)


def collect_leaks(spark, rows, items, rule=LeakRule()):
    results = find_leaks(
        documents(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA), rule
    ).collect()
    assert len(results) == len(rows)
    return {row.doc_id: row.leaks for row in results if row.leaks}


def test_block_max_wand_matches_exhaustive_scoring(spark):
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 301)]
    items = [
        rng.choices(range(300), weights, k=rng.randrange(5, 30)) for _ in range(70)
    ]
    queries = [
        rng.choices(range(400), k=rng.randrange(150)) + items[n % 70][:9]
        for n in range(300)
    ]
    doc_freq = Counter(term for item in items for term in set(item))
    avg_length = sum(map(len, items)) / len(items)

    def compute_bm25(item, query):
        saturation = 1.2 * (0.25 + 0.75 * len(item) / avg_length)
        return sum(
            math.log1p((70.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * tf
            * 2.2
            / (tf + saturation)
            for term, tf in Counter(item).items()
            if term in query
        )

    normalized_scores = {
        (q, i): compute_bm25(item, set(query)) / compute_bm25(item, set(item))
        for q, query in enumerate(queries)
        for i, item in enumerate(items)
    }
    items_df = spark.createDataFrame(
        list(enumerate(items)), "item long, words array<long>"
    )
    postings = (
        build_item_postings(items_df)
        .orderBy("item")
        .toArrow()["postings"]
        .combine_chunks()
    )
    lengths = np.array([len(query) for query in queries])
    hashes = np.concatenate(queries).astype(np.uint64)
    for threshold in (0.1, 0.4, 0.9):
        hits = ItemIndex(postings, threshold).search(
            hashes, lengths.cumsum() - lengths, lengths
        )
        expected = {
            pair: score
            for pair, score in normalized_scores.items()
            if score >= threshold
        }
        assert expected and {(q, i): score for q, i, score in hits} == pytest.approx(
            expected
        )


def test_job_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, medium_tables
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for (text,) in get_table_rows(medium_tables, "benchmark", "text")
    ]
    texts = [
        (n, normalize(text))
        for n, text in get_table_rows(medium_tables, "documents", "doc_id", "text")
    ]
    result_df = contaminated_documents(spark, medium_tables).select(
        "doc_id", "contaminated"
    )
    assert sorted_rows(result_df) == sorted_rows(
        (n, any(item in text for item in items)) for n, text in texts
    )


def test_finds_items_at_every_offset_and_in_every_shard(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("platesift.llm.decontamination.WORDS_PER_SHARD", 150)
    items = [(n, generate_text(-n, 10 * n), "") for n in range(1, 9)]
    rows = [
        (n, f"{generate_text(n + 9, n)} {items[n % 8][1]} {generate_text(999, 90)}")
        for n in range(200)
    ]
    leaks_by_doc = collect_leaks(spark, rows, items)
    assert {
        n: [(leak.item_id, leak.overlap) for leak in leaks]
        for n, leaks in leaks_by_doc.items()
    } == {n: [(n % 8 + 1, 1.0)] for n in range(200)}


@pytest.mark.parametrize("operator", [find_leaks, drop_contaminated])
def test_single_shard_is_searched_once_without_shuffle(spark, operator):
    items_df = spark.createDataFrame([(7, QUESTION, ANSWER)], BENCHMARK_SCHEMA)
    result_df = operator(documents(spark, [(1, QUESTION)]), items_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_verifies_question_and_answer_overlap(spark):
    item_text = f"{QUESTION} {ANSWER}"
    rows = [
        (1, item_text.upper().replace(" ", "!! — ")),
        (2, f"{QUESTION}? Who knows."),
        (3, " ".join(reversed(item_text.split()))),
        (4, ANSWER),
        (5, edited(item_text, 0, 2)),
    ]
    leaks_by_doc = collect_leaks(spark, rows, [(7, QUESTION, ANSWER)])
    assert set(leaks_by_doc) == {1, 2, 5}
    assert [leaks_by_doc[n][0][3:5] for n in (1, 2)] == [(1.0, 1.0), (1.0, 0.0)]
    strict_rule = LeakRule(min_answer_overlap=1.0)
    assert set(
        collect_leaks(spark, rows[:4], [(7, QUESTION, ANSWER)], strict_rule)
    ) == {1}


def test_edge_case_rows(spark):
    items = [
        (None, QUESTION, None),
        (None, QUESTION, None),
        (2, None, None),
        (3, "too short", ""),
    ]
    clean = [(1, None), (2, ""), (3, "too short"), (4, "same id as a leak")]
    contaminated = [
        (4, QUESTION),
        (4, QUESTION),
        (None, f"{generate_text(5, 200_000)} {QUESTION}"),
    ]
    leaks_by_doc = collect_leaks(spark, clean + contaminated, items)
    assert set(leaks_by_doc) == {4, None}
    for (leak,) in leaks_by_doc.values():
        assert (leak.item_id, leak.answer_overlap) == (None, None)
    result_df = drop_contaminated(
        documents(spark, clean + contaminated),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    )
    assert sorted_rows(result_df) == sorted_rows(documents(spark, clean))


def test_empty_inputs(spark):
    assert collect_leaks(spark, [], [(1, QUESTION, ANSWER)]) == {}
    assert collect_leaks(spark, [(1, QUESTION)], []) == {}


def test_splits_items_into_question_and_answer(spark):
    qa_pairs = [
        ("Why? Answer:", " So. Yes"),
        ("Is it? Or not?", " No."),
        ("One.", " Two."),
        ("Hm?", ""),
    ]
    texts = [("".join(pair),) for pair in qa_pairs] + [(None,)]
    result_df = split_items(spark.createDataFrame(texts, "text string")).select(
        "question", "answer"
    )
    assert sorted_rows(result_df) == sorted_rows([*qa_pairs, ("", "")])
