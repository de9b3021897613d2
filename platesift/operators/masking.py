"""Mask words from a stored word list in a text column.

A word list is a DataFrame of ``id`` and ``word``; entries apply in id order. It is fetched in
sections of bounded size, each applied as one projection, so the text is never joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from platesift import runtime
from platesift.functions.lexicon import REPLACEMENTS_TYPE, Entry, Lexicon
from platesift.functions.text import MASK, strip
from platesift.operators.columns import with_costly_column, with_optional_column

SECTIONS_PER_PLAN = 10


def parse_word_entries(lines: DataFrame) -> DataFrame:
    """Trim each word list line into a ``word`` column and drop blank lines."""
    return (
        lines.withColumn("word", strip(F.col("line")))
        .filter(F.col("word") != "")
        .drop("line")
    )


def dedupe_entries(words: DataFrame) -> DataFrame:
    """Deduplicate the word list, keeping the lowest id per word, since repeats match nothing new.

    Entries that contain the mask are always kept, as they can match the output of earlier entries.
    """
    mask_entry_id = F.when(F.col("word").contains(MASK), F.col("id")).alias("own_turn")
    return (
        words.groupBy("word", mask_entry_id)
        .agg(F.min("id").alias("id"))
        .select("id", "word")
    )


def mask_text(
    df: DataFrame, *word_lists: DataFrame, column: str = "text", optional: bool = False
) -> DataFrame:
    """Replace each word that starts with a listed entry with five asterisks, ignoring case.

    Set ``optional`` for views, where many queries do not read the text column.
    """
    with_column = with_optional_column if optional else with_costly_column

    def apply_section(acc: DataFrame, lexicon: Lexicon) -> DataFrame:
        return with_column(acc, column, lexicon.mask(column))

    return _apply_by_section(df, word_lists, apply_section)


def with_replacements(df: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``replacements``: the ``entry_id`` and ``form`` of each match masking would replace."""

    def apply_section(acc: DataFrame, lexicon: Lexicon) -> DataFrame:
        replacements = F.concat("replacements", lexicon.replacements("_left"))
        acc = with_costly_column(acc, "replacements", replacements)
        return acc.withColumn("_left", lexicon.mask("_left"))

    initial_columns = {
        "_left": F.col("text"),
        "replacements": F.array().cast(REPLACEMENTS_TYPE),
    }
    return _apply_by_section(
        df.withColumns(initial_columns), [words], apply_section
    ).drop("_left")


def _apply_by_section(
    df: DataFrame,
    word_lists: Iterable[DataFrame],
    apply_section: Callable[[DataFrame, Lexicon], DataFrame],
) -> DataFrame:
    entries = (
        Entry(row.id, row.word) for words in word_lists for row in _fetch_entries(words)
    )
    for section_number, lexicon in enumerate(Lexicon.sections(entries), 1):
        df = apply_section(df, lexicon)
        if section_number % SECTIONS_PER_PLAN == 0 and not df.isStreaming:
            df = runtime.checkpoint(df)
    return df


def _fetch_entries(words: DataFrame) -> Iterable[Row]:
    """Fetch word list rows in id order.

    Long lists are deduplicated, as they mostly result from resubmitting the same words every run.
    """
    first_page = words.orderBy("id").take(runtime.ROWS_PER_FETCH)
    if len(first_page) < runtime.ROWS_PER_FETCH:
        return first_page
    return runtime.iter_rows_paginated(dedupe_entries(words), "id")
