"""Tests that masking is equivalent to applying the word list entries sequentially.

The inappropriate words are synthetic test data.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platesift.operators.masking import mask_text, with_replacements, parse_word_entries
from tests.support import create_feed_df, create_df, word_list


def masked(spark, words, *texts):
    df = create_df(spark, list(enumerate(texts)), "number bigint, text string")
    return [
        text for _, text in sorted(mask_text(df, word_list(spark, *words)).collect())
    ]


def reference_mask(text, words):
    """Scan the text once per entry and return the masked text and sorted replacements."""

    def is_word_char(pos):
        return 0 <= pos < len(text) and (text[pos].isalnum() or text[pos] == "_")

    replacements = []
    for entry_id, word in enumerate(words, 1):
        fragments, pos = [], 0
        while pos < len(text):
            end = pos + len(word)
            is_match = (
                is_word_char(pos - 1) != is_word_char(pos)
                and text[pos:end].upper() == word.upper()
            )
            while is_match and is_word_char(end):
                end += 1
            if is_match and is_word_char(end - 1):
                replacements.append((entry_id, text[pos:end]))
                fragments.append("*****")
                pos = end
            else:
                fragments.append(text[pos])
                pos += 1
        text = "".join(fragments)
    return text, sorted(replacements)


@pytest.mark.parametrize(
    "words, text, expected",
    [
        (["scum"], "Scummy, SCUM scum!", "*****, ***** *****!"),
        (["scum"], "a-scum's", "a-*****'s"),
        (["scum"], "_scum 1scum éscum 𝐀scum", "_scum 1scum éscum 𝐀scum"),
        (["scum"], "scumé scum² scum𝐀 😀scum", "***** ***** ***** 😀*****"),
        (["scum"], "scum\u0301x e\u0301scum", "*****\u0301x e\u0301*****"),
        (["scum"], "scum*****", "**********"),
        (
            ["écu", "οδος", "ß", "ski"],
            "ÉCUME ΟΔΟΣΑ ẞx ſKİ ss",
            "***** ***** ***** ***** ss",
        ),
        (["egg", "bad egg"], "bad egg", "bad *****"),
        (["bad egg", "egg"], "bad eggs, egg", "*****, *****"),
        (["b c", "a b"], "a b c", "a *****"),
        (["a$$"], "a$$hat a$$ x", "***** a$$ x"),
        (["#yuk"], "#yuk a#yuk#yuks", "#yuk a**********"),
        (["egg", "a ***** b"], "a egg b", "*****"),
        (
            ["it's", "a\\E.", "${x}y", "[a]"],
            "it's a\\E.x a\\Ex q${x}y",
            "***** ***** a\\Ex q*****",
        ),
        ([], "anything", "anything"),
        (["scum", "bad egg"], None, None),
    ],
)
def test_mask_text_examples(spark, words, text, expected):
    assert masked(spark, words, text) == [expected]


def test_masks_long_text_completely(spark):
    text = "fine bad egg " * 50_000 + "scum"
    assert masked(spark, ["bad egg", "scum"], text) == [
        "fine ***** " * 50_000 + "*****"
    ]


def test_handles_large_word_list_with_many_phrases(spark):
    words = [f"w{n}x" if n % 25 else f"p{n} q" for n in range(6_000)] + ["q"]
    assert masked(spark, words, "w1xs p5975 q w5999x p1 q w2") == [
        "***** ***** ***** p1 ***** w2"
    ]


def test_deduplicates_repeated_word_list_entries(spark, capsys):
    words_df = word_list(spark, *["bad egg", "scum"] * 4_000)
    result_df = mask_text(
        create_feed_df(spark, "bad egg, scum"), words_df, column="line"
    )
    result_df.explain()
    assert capsys.readouterr().out.count("Generate") == 1
    assert result_df.first().line == "*****, *****"


def test_repeated_entry_containing_mask_can_match_again(spark, tight_limits):
    assert masked(spark, ["a ***** b", "egg"] * 4, "a a a egg b b b") == ["*****"]


_TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "A", "é", "É", "1", " ", " ", "$", "*", "*****"]
)


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    words=st.lists(
        st.lists(_TEXT_FRAGMENTS, min_size=1, max_size=4).map("".join),
        min_size=1,
        max_size=6,
    ),
    chance=st.randoms(use_true_random=True),
)
def test_matches_reference_implementation(spark, words, chance):
    fragments = [*words, "a", "B", "é", " ", " ", "$", "*"]
    texts = {
        "".join(chance.choices(fragments, k=chance.randint(1, 9))) for _ in range(150)
    }
    df = create_df(
        spark, [(text, text) for text in texts], "written string, text string"
    )
    words_df = word_list(spark, *words)
    for row in mask_text(with_replacements(df, words_df), words_df).collect():
        assert (row.text, sorted(map(tuple, row.replacements))) == reference_mask(
            row.written, words
        )


def test_trims_unicode_whitespace_from_entries(spark):
    lines = ["", " \t", "\u3000Two  words\xa0", "\x1c\x85x\u2028", "\u200bkept"]
    entries = (
        parse_word_entries(create_feed_df(spark, *lines)).orderBy("line_id").collect()
    )
    assert [entry.word for entry in entries] == ["Two  words", "x", "\u200bkept"]
