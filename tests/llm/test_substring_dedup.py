"""Test substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import random

import pytest

from platesift.llm.jobs import documents_without_repeats
from platesift.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_factors,
)
from tests.llm.support import (
    WORD,
    sorted_rows,
    documents,
    generate_text,
    get_table_rows,
)


def expected_deduplicated_rows(rows, width):
    tokenized = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    windows = [
        (
            [hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)]
            if doc_id is not None
            else []
        )
        for doc_id, words in tokenized
    ]
    min_doc_id = {}
    for (doc_id, _), doc_windows in zip(tokenized, windows):
        for window in doc_windows:
            min_doc_id[window] = min(min_doc_id.get(window, doc_id), doc_id)
    for (doc_id, words), doc_windows in zip(tokenized, windows):
        starts = (
            i for i, window in enumerate(doc_windows) if min_doc_id[window] < doc_id
        )
        removed_positions = {pos for i in starts for pos in range(i, i + width)}
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def run_substring_dedup(spark, rows, width):
    return sorted_rows(
        remove_repeated_passages(documents(spark, rows), width).drop("spans")
    )


def test_job_matches_brute_force_on_sample_documents(spark, medium_tables):
    rows = expected_deduplicated_rows(
        get_table_rows(medium_tables, "documents", "doc_id", "text"), 50
    )
    expected = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in rows]
    assert sorted_rows(documents_without_repeats(spark, medium_tables)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("width, blocks_per_shard", [(12, 1_000), (12, 2), (3, 5)])
def test_matches_brute_force_on_two_word_vocabulary(
    spark, monkeypatch, no_broadcasts, width, blocks_per_shard
):
    monkeypatch.setattr(
        "platesift.llm.substring_dedup.BLOCKS_PER_SHARD", blocks_per_shard
    )
    rng = random.Random(width)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(70)))) for n in range(-20, 60)
    ]
    assert run_substring_dedup(spark, rows, width) == sorted_rows(
        expected_deduplicated_rows(rows, width)
    )


def test_finds_window_across_factor_boundary_and_reports_factor_sources(spark):
    words = generate_text(0, 70).split()
    words_by_doc = {1: words[:60], 2: ["x", *words[15:68]], 3: words}
    input_df = documents(
        spark, [(n, " ".join(doc_words)) for n, doc_words in words_by_doc.items()]
    )
    factors = find_repeated_factors(input_df).collect()
    assert {pos for f in factors for pos in range(f.start, f.end)} == set(range(68))
    assert {(f.doc, f.source_doc) for f in factors} == {(3, 1), (3, 2)}
    for f in factors:
        assert (
            words[f.start : f.end]
            == words_by_doc[f.source_doc][f.source_start :][: f.end - f.start]
        )


def test_edge_case_rows(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(2, 60_000)
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, f"{passage} {passage}"),
        (4, f"{passage} {passage}"),
        (5, "é\t" + passage.replace(" ", " \r\n") + " joined"),
        (6, passage.upper()),
        (7, f"one {passage} two"),
        (7, f"{passage} three"),
        (8, long_text),
        (9, f"head {long_text} tail"),
        (10, "la " * 3_000),
        (11, "la " * 50),
    ]
    assert run_substring_dedup(spark, rows, 50) == sorted_rows(
        expected_deduplicated_rows(rows, 50)
    )


def test_empty_input(spark):
    assert run_substring_dedup(spark, [], 50) == []
