"""Test near-duplicate document clusters against all-pairs Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest

from platesift.llm.jobs import near_duplicate_documents
from platesift.llm.minhash_dedup import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.support import (
    sorted_rows,
    documents,
    edited,
    expected_near_duplicates,
    generate_text,
    shingles_of,
    get_table_rows,
)


def test_job_matches_brute_force_on_sample_documents(spark, medium_tables):
    expected = expected_near_duplicates(
        get_table_rows(medium_tables, "documents", "doc_id", "text"), 85
    )
    assert sorted_rows(near_duplicate_documents(spark, medium_tables)) == sorted_rows(
        expected
    )


def test_multi_block_group_keeps_edges_near_threshold(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr("platesift.llm.minhash_dedup.DOCUMENTS_PER_BLOCK", 6)
    base_text = generate_text(0, 150)
    texts = [edited(base_text, seed, 1 + seed % 4) for seed in range(90)]
    texts += [edited(text, -seed, 1) for seed, text in enumerate(texts[::3], 1)] + [
        texts[7]
    ] * 30
    rows = list(enumerate(texts))
    expected = expected_near_duplicates(rows, 80)
    assert 5 < sum(row[3] for row in expected) < 80
    assert sorted_rows(
        find_near_duplicate_clusters(documents(spark, rows))
    ) == sorted_rows(expected)


def test_edge_case_rows_and_similarity_at_exact_threshold(spark):
    words = generate_text(1, 24).split()
    long_text = generate_text(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, ""),
        (5, "Two Words"),
        (6, "two\n\nwords "),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
        (10, " ".join(words)),
        (11, " ".join(words[:21])),
        (12, " ".join(words[4:])),
        (-13, long_text),
        (14, edited(long_text, 0, 50)),
        (15, "again"),
        (15, "again"),
    ]
    result_df = find_near_duplicate_clusters(
        documents(spark, [*rows, (None, "two words")]), MinHash(0.85)
    )
    assert sorted_rows(result_df) == sorted_rows(
        [*expected_near_duplicates(rows, 85), (None, 1, None, True)]
    )
    assert {(11, 17, 10, False), (12, 16, 12, True)} <= set(sorted_rows(result_df))


def test_drop_near_duplicates_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(3, 100)
    expected = [(1, text), (3, None), (4, None), (None, text), (5, "alone")]
    input_df = documents(spark, [*expected, (1, text), (2, edited(text, 0, 1))])
    assert sorted_rows(drop_near_duplicates(input_df)) == sorted_rows(
        documents(spark, expected)
    )


def test_empty_input(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(bits=bits)
    pairs = [
        (generate_text(seed, 300), edited(generate_text(seed, 300), seed, seed % 60))
        for seed in range(300)
    ]
    left, right = (
        minhash.pack(minhash.minima(*minhash.shingle_sets(pa.array(texts))))
        for texts in zip(*pairs)
    )
    shingle_pairs = [tuple(map(shingles_of, pair)) for pair in pairs]
    errors = minhash.estimate(left, right) - [
        len(a & b) / len(a | b) for a, b in shingle_pairs
    ]
    assert left[0].nbytes == bits * minhash.hashes // 8
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.3
