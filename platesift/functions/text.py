"""Column expressions for measuring, tokenising and hashing review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platesift.functions.arithmetic import quotient_in_hundredths, truncated_quotient

# Replacement for a masked word, regardless of its length.
MASK = "*****"

# Words consist of Unicode letters, numbers and the underscore. Combining marks end a word.
WORD_CHARACTERS = r"\p{L}\p{N}_"
WORD_PATTERN = f"[{WORD_CHARACTERS}]+"

# Unicode whitespace and the four ASCII separators.
_WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def _count_occurrences(text: Column, ascii_literal: str) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(ascii_literal))
    )
    return truncated_quotient(removed_bytes, F.lit(len(ascii_literal)))


def mask_count(text: Column) -> Column:
    """Count non-overlapping masks, including any typed by the author. Return 0 for null."""
    return F.coalesce(_count_occurrences(text, MASK), F.lit(0))


def word_count(text: Column) -> Column:
    """Count words as spaces plus one. Tabs, newlines and non-breaking spaces are not delimiters."""
    return _count_occurrences(text, " ") + 1


def mask_ratio_pct(text: Column) -> Column:
    """Return masks per word as an integer percentage, rounded half up. It can exceed 100."""
    ratio = quotient_in_hundredths(mask_count(text), word_count(text))
    return F.when(text.contains(MASK), ratio).otherwise(0)


def extract_words(text: Column) -> Column:
    """Tokenise the text into words, preserving order, then lowercase each word separately."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_CLASS}++|(?<!{_WHITESPACE_CLASS}){_WHITESPACE_CLASS}++\z",
        "",
    )


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash, used to test equality without shuffling the full text."""
    return F.unhex(F.sha2(text, 256))
