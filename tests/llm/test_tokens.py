"""Test encoding, decoding and prefix token counts against the SentencePiece library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platesift.llm.jobs import document_token_counts, encoded_documents
from platesift.llm.piece_coding import TransferMatrix, decode, encode
from platesift.llm.pieces import load_model, read_model, with_leading_space
from platesift.llm.token_counts import (
    max_chars_within_budget,
    count_tokens,
    tokens_in_prefix,
    truncate_to_budget,
)
from tests.llm.support import sorted_rows, documents, generate_text, get_table_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n\ttabs\r\n",
    "<s>special</s> <unk> <0x41>",
    "naïve ﬁ 字漢\U0001f9ea\U0001f9ea\x00 é " * 9,
    "a" * 301,
    " " * 211 + "x",
    "=" * 97 + "-" * 130,
    "internationalizationcharacteristics" * 12,
    "a ▁ mark▁▁here",
]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text("aeinrst  =.\né▁字\U0001f9ea", max_size=60) | st.text(), max_size=30
    )
)
def test_recurrence_matches_sentencepiece_ids(library, texts):
    table = load_model(read_model()).table(
        with_leading_space(pa.array(texts, pa.string()))
    )
    assert table.ids().to_pylist() == [library.encode(text) for text in texts]


@pytest.mark.parametrize("chunk_chars", [16, 37, 16_384])
def test_encoding_matches_sentencepiece_for_any_chunk_size(
    spark, library, small_tables, chunk_chars
):
    texts = EDGE_CASE_TEXTS + [
        text for (text,) in get_table_rows(small_tables, "documents", "text")[:6]
    ]
    rows = [*enumerate(texts), (6, texts[6]), (6, texts[7]), (None, texts[8])]
    encoded_df = encode(documents(spark, rows), chunk_chars=chunk_chars).select(
        "doc_id", "token_ids"
    )
    assert sorted_rows(encoded_df) == sorted_rows(
        (n, library.encode(text or "")) for n, text in rows
    )


def test_large_texts_round_trip(spark, library):
    texts = [generate_text(0, 150_000), "ab" * 60_000]
    results = (
        decode(encode(documents(spark, enumerate(texts)))).orderBy("doc_id").collect()
    )
    assert [(row.text, row.token_ids) for row in results] == [
        (t, library.encode(t)) for t in texts
    ]


def test_jobs_match_sentencepiece_on_sample_documents(spark, library, small_tables):
    rows = get_table_rows(small_tables, "documents", "doc_id", "text")
    tokens_by_doc = {n: library.encode(text) for n, text in rows}
    assert sorted_rows(encoded_documents(spark, small_tables)) == sorted_rows(
        (n, len(token_ids), token_ids, True) for n, token_ids in tokens_by_doc.items()
    )
    assert sorted_rows(
        document_token_counts(spark, small_tables).drop("fit_chars")
    ) == sorted_rows(
        (n, len(text.encode()), len(tokens_by_doc[n]), len(tokens_by_doc[n]) > 4096)
        for n, text in rows
    )


def test_decodes_edge_case_token_ids(spark, library):
    text_ids = library.encode("Hello there")
    valid_sequences = [
        [],
        [1, *text_ids, 2],
        [0, *text_ids],
        [3 + 0xE5, 3 + 0xAD, *text_ids],
        [3 + 0x20, *text_ids],
    ]
    rows = [(ids, library.decode(ids)) for ids in valid_sequences]
    rows += [(None, ""), ([None, -1, 10**6], library.decode([0, 0, 0]))]
    decoded_df = decode(
        spark.createDataFrame(rows, "token_ids array<int>, expected string")
    )
    assert [row.text for row in decoded_df.collect()] == [text for _, text in rows]


def test_max_plus_product_is_associative_and_selects_best_path():
    first = TransferMatrix({("s", "a"): -1, ("s", "b"): -3})
    second = TransferMatrix({("a", "c"): -9, ("b", "c"): -2, ("a", "d"): -1})
    third = TransferMatrix({("c", "e"): -1, ("d", "e"): -7})
    for product in ((first @ second) @ third, first @ (second @ third)):
        assert product.weights == {("s", "e"): -6}
        assert list(product.path("s", "e")) == [("s", "b"), ("b", "c"), ("c", "e")]


def test_prefix_counts_and_budget_cutoffs_are_exact(spark, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    budgets = [0, 1, 7, 10**6]
    counts_df = count_tokens(
        documents(spark, rows), budgets=budgets, keep_prefix_counts=True
    )
    prefix_counts = F.col("prefix_counts")
    derived_columns = {
        "within": max_chars_within_budget(prefix_counts, F.lit(7)),
        "in_nine": tokens_in_prefix(prefix_counts, F.lit(9)),
    }
    results = counts_df.withColumns(derived_columns).collect()
    assert len(results) == len(rows)
    for row in results:
        text = row.text or ""
        counts = [len(library.encode(text[:end])) for end in range(len(text) + 1)]
        cutoffs = [
            max(end for end, n in enumerate(counts) if n <= budget)
            for budget in budgets
        ]
        assert (row.prefix_counts, row.n_tokens, row.fit_chars) == (
            counts[1:],
            counts[-1],
            cutoffs,
        )
        assert (row.within, row.in_nine, row.score) == (
            cutoffs[2],
            counts[:10][-1],
            "extra",
        )


def test_count_udf_runs_once_and_truncation_fits_budget(spark, library):
    input_df = documents(spark, [(1, generate_text(1, 100_000)), (2, None)])
    plan = count_tokens(input_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("apply(") == 1
    truncated, empty = (
        row.text for row in truncate_to_budget(input_df, 50).orderBy("doc_id").collect()
    )
    assert (len(library.encode(truncated)), empty) == (50, "")


def test_empty_inputs(spark):
    assert count_tokens(documents(spark, [])).collect() == []
    assert decode(encode(documents(spark, []))).collect() == []
