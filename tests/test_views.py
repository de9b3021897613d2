"""SQL view masking matches the pipeline for any lexicon size. The offensive words are made up."""

import random
import time
from itertools import product

import pytest

from platesift import register_views
from platesift.sources.warehouse import Warehouse
from tests.support import collect_rows, write_tables
from tests.test_masking import reference_mask, masked


def query_view_texts(spark, base_dir, words, texts):
    base_dir.mkdir(exist_ok=True)
    tables = write_tables(
        base_dir,
        reviews=[
            (n, 1, n, text, 5.0, "2024-01-01T00:00:00.0Z", 1)
            for n, text in enumerate(texts)
        ],
        inappropriate_words=[(n, word, 1) for n, word in enumerate(words)],
    )
    session = spark.newSession()
    register_views(Warehouse(session, tables).open_store(f"{base_dir}/store"))
    return [
        row[1]
        for row in collect_rows(
            session.sql("SELECT review_id, text FROM current_reviews")
        )
    ]


def test_views_match_pipeline_masking_for_phrases_casing_and_literal_masks(
    spark, tmp_path
):
    words = [
        "bad egg",
        "Egg",
        "a ***** b",
        "egg roll",
        "süß",
        "οδος",
        "ſki",
        "𐐀x",
        "#yuk",
        "[a]$",
    ]
    texts = [
        *(
            "a egg b",
            "bad eggs, egg roll",
            "SÜẞER ΟΔΟΣΑ SKİ 𐐨Xy",
            "𝐀egg _egg 😀egg éegg",
        ),
        *("#yuk a#yuk#yuks", "x[A]$y SÜẞER ski", "clean", " "),
    ]
    assert query_view_texts(spark, tmp_path, words, texts) == masked(
        spark, words, *texts
    )


@pytest.mark.parametrize(
    "words",
    [
        ["ab", "abc", "b a", "C", "ba", "a-", "*****-b"],
        ["abca", "ABb", "abcb", "acb", "bab"],
    ],
)
def test_views_distinguish_lexicon_entries_with_common_prefix(spark, tmp_path, words):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aabbcAB  -*", k=rng.randint(1, 30))) for _ in range(2_000)
    ]
    expected = [reference_mask(text, words)[0] for text in texts]
    assert query_view_texts(spark, tmp_path, words, texts) == expected


def test_view_masking_scales_sublinearly_with_lexicon_size(spark, tmp_path):
    words = ["ex" + "".join(letters) for letters in product("bdfgjkqvwz", repeat=4)]
    texts = ["we were seen here " * 200] * 1_000

    def measure_runtime(lexicon_size):
        start_time = time.perf_counter()
        assert (
            query_view_texts(
                spark, tmp_path / str(lexicon_size), words[:lexicon_size], texts
            )
            == texts
        )
        return time.perf_counter() - start_time

    assert 5 * measure_runtime(10) > measure_runtime(10_000)
