"""Masking expressions for an ordered word list.

Entries have sequential semantics: each one replaces every substring that starts at a word boundary,
matches the entry case-insensitively and extends to the end of the word. One pass per entry would
mean hundreds of passes per text, so two properties are used to get the same result in about one:

* *Single-word* entries, made of word characters only, always replace one whole word. Their relative
  order does not matter, so they share one trie regex.
* *Phrases*, which contain a space or punctuation, are order-dependent. However, masking creates no
  new word boundaries, so it cannot introduce a match unless the phrase contains the mask itself.

A text with no matches is scanned once, and a text with no phrase matches needs one replacement.
Only the few remaining texts are processed sequentially.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, islice
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from platesift.functions.sql_text import quote
from platesift.functions.text import MASK, WORD_CHARACTERS

REPLACEMENTS_TYPE = "array<struct<entry_id: bigint, form: string>>"

MAX_ENTRIES = 5_000
MAX_PHRASES = 100

# Java lookbehinds use whole code points only if the pattern contains a character above U+FFFF.
# U+10000 is already a letter, so including it has no other effect.
WORD_CLASS = f"[{WORD_CHARACTERS}\U00010000]"

_LAST_CASED_CHARACTER = 0x1FFFF
_PREFILTER_LENGTH = 3


class Entry(NamedTuple):
    id: int
    word: str


class Lexicon:
    """Builds masking expressions for a word list, or for one section of a long list."""

    def __init__(self, entries: Iterable[Entry]) -> None:
        self._entries = list(_drop_shadowed_entries(entries))
        self._plain = [entry for entry in self._entries if _is_single_word(entry.word)]
        self._phrases = [
            entry for entry in self._entries if not _is_single_word(entry.word)
        ]
        self._turns: list[list[Entry]] = []
        for is_single_word, group in groupby(
            self._entries, lambda entry: _is_single_word(entry.word)
        ):
            self._turns += (
                [list(group)] if is_single_word else [[entry] for entry in group]
            )

    @classmethod
    def sections(cls, entries: Iterable[Entry]) -> Iterator[Lexicon]:
        """Split a word list into lexicons of bounded size, which must be applied in order."""
        remaining = iter(entries)
        while section := list(_take_within_limits(_drop_shadowed_entries(remaining))):
            yield cls(section)

    def mask(self, column_name: str) -> Column:
        """Return the column's text with all matches masked."""
        text_sql = f"`{column_name}`"
        steps = [_replace("so_far", group) for group in self._turns]
        return self._cheapest(
            text_sql,
            untouched=text_sql,
            at_once=_replace(text_sql, self._plain),
            in_turns=_fold_sql(text_sql, steps),
        )

    def replacements(self, column_name: str) -> Column:
        """Return each substring that :meth:`mask` replaces, with the ID of the matching entry."""
        text_sql = f"`{column_name}`"
        empty_array = f"CAST(array() AS {REPLACEMENTS_TYPE})"

        def build_state(current_text: str, matches: str) -> str:
            return f"named_struct('text', {current_text}, 'found', {matches})"

        steps = [
            build_state(
                _replace("so_far.text", group),
                f"concat(so_far.found, {_find_replacements_sql('so_far.text', group)})",
            )
            for group in self._turns
        ]
        return self._cheapest(
            text_sql,
            untouched=empty_array,
            at_once=(
                _find_replacements_sql(text_sql, self._plain)
                if self._plain
                else empty_array
            ),
            in_turns=_fold_sql(build_state(text_sql, empty_array), steps) + ".found",
        )

    def _cheapest(
        self, text_sql: str, untouched: str, at_once: str, in_turns: str
    ) -> Column:
        if not self._phrases:
            return F.expr(at_once)
        branches = (
            f"WHEN NOT {_contains_any_sql(text_sql, self._entries)} THEN {untouched}"
        )
        if not any(MASK in phrase.word for phrase in self._phrases):
            branches += (
                f" WHEN NOT {_contains_any_sql(text_sql, self._phrases)} THEN {at_once}"
            )
        return F.expr(f"CASE {branches} ELSE {in_turns} END")


def equals_any_ignore_case(text: Column, words: Sequence[str]) -> Column:
    """Check whether the text equals any of the words, using the same case folding as masking."""
    return text.rlike(rf"\A{_build_trie_regex(words)}\z") if words else F.lit(False)


def _drop_shadowed_entries(entries: Iterable[Entry]) -> Iterator[Entry]:
    """Yield case-normalised entries, skipping those made unreachable by earlier entries."""
    seen_words: set[str] = set()
    seen_phrases: set[str] = set()
    for entry in entries:
        word = "".join(_case_variants(character)[0] for character in entry.word)
        is_shadowed = any(word[: index + 1] in seen_words for index in range(len(word)))
        is_duplicate = word in seen_phrases and MASK not in word
        if word and not is_shadowed and not is_duplicate:
            (seen_words if _is_single_word(word) else seen_phrases).add(word)
            yield Entry(entry.id, word)


def _take_within_limits(entries: Iterator[Entry]) -> Iterator[Entry]:
    phrase_count = 0
    for entry in islice(entries, MAX_ENTRIES):
        yield entry
        phrase_count += not _is_single_word(entry.word)
        if phrase_count == MAX_PHRASES:
            return


def _fold_sql(initial_value: str, steps: Sequence[str]) -> str:
    """Build SQL applying steps to ``so_far`` in order, with no nesting and constant patterns."""
    branches = " ".join(
        f"WHEN {index} THEN {step}" for index, step in enumerate(steps, 1)
    )
    next_value = f"CASE turn {branches} END"
    return f"aggregate(sequence(1, {len(steps)}), {initial_value}, (so_far, turn) -> {next_value})"


def _contains_any_sql(text_sql: str, entries: Sequence[Entry]) -> str:
    words = [entry.word for entry in entries]
    not_inside_word = f"(?:(?<!{WORD_CLASS})|(?!{WORD_CLASS}))"
    return f"regexp_like({text_sql}, {quote(_build_ascii_prefilter(words) + not_inside_word + _build_trie_regex(words))})"


def _replace(text_sql: str, entries: Sequence[Entry]) -> str:
    return (
        f"regexp_replace({text_sql}, {quote(_build_pattern(entries))}, '{MASK}')"
        if entries
        else text_sql
    )


def _find_replacements_sql(text_sql: str, entries: Sequence[Entry]) -> str:
    matches = f"regexp_extract_all({text_sql}, {quote(_build_pattern(entries))}, 0)"
    replacement = f"named_struct('entry_id', {_matching_entry_id_sql('form', entries)}, 'form', form)"
    return f"transform({matches}, form -> {replacement})"


def _matching_entry_id_sql(match_sql: str, entries: Sequence[Entry]) -> str:
    """Build SQL for the ID of the first entry that is a prefix of the matched text.

    The first such entry is also the longest, since a later, longer one would be shadowed.
    """
    if len(entries) == 1:
        return f"{entries[0].id}L"
    words = [entry.word for entry in entries]
    alphabet = sorted(set("".join(words)))
    variant_chars = "".join(_case_variants(character) for character in alphabet)
    canonical_chars = "".join(
        character * len(_case_variants(character)) for character in alphabet
    )
    prefix = f"regexp_extract({match_sql}, {quote('^' + _build_trie_regex(words))}, 0)"
    word_id_pairs = ", ".join(f"{quote(entry.word)}, {entry.id}L" for entry in entries)
    return f"map({word_id_pairs})[translate({prefix}, {quote(variant_chars)}, {quote(canonical_chars)})]"


def _build_pattern(entries: Sequence[Entry]) -> str:
    """Build the regex for one phrase or for a group of single-word entries."""
    words = [entry.word for entry in entries]
    boundary = (
        f"(?<!{WORD_CLASS})" if _is_single_word(words[0][0]) else f"(?<={WORD_CLASS})"
    )
    suffix = f"{WORD_CLASS}*+" if _is_single_word(words[0][-1]) else f"{WORD_CLASS}++"
    return _build_ascii_prefilter(words) + boundary + _build_trie_regex(words) + suffix


def _build_ascii_prefilter(words: Sequence[str]) -> str:
    """Build an ASCII-only lookahead that rejects most positions before slower Unicode checks."""
    char_classes = []
    for position in range(min(_PREFILTER_LENGTH, *map(len, words))):
        allowed = {
            variant for word in words for variant in _case_variants(word[position])
        }
        excluded = "".join(_escape(c) for c in map(chr, range(128)) if c not in allowed)
        char_classes.append(f"[^{excluded}]" if excluded else "(?s:.)")
    return f"(?={''.join(char_classes)})"


def _build_trie_regex(words: Sequence[str]) -> str:
    """Build a case-insensitive, longest-match regex that tests each shared prefix only once."""
    prefix = commonprefix(words)
    suffixes = sorted({word[len(prefix) :] for word in words} - {""})
    pattern = "".join(
        "[" + "".join(map(_escape, _case_variants(character))) + "]"
        for character in prefix
    )
    if suffixes:
        branches = [
            _build_trie_regex(list(group))
            for _, group in groupby(suffixes, lambda suffix: suffix[0])
        ]
        pattern += f"(?:{'|'.join(branches)})" + ("?" if prefix in words else "")
    return pattern


def _escape(character: str) -> str:
    return character if character.isalnum() else f"\\x{{{ord(character):x}}}"


def _is_single_word(word: str) -> bool:
    return re.fullmatch(r"\w+", word) is not None


def _case_variants(character: str) -> str:
    """Return all case variants of a character, such as Σ, ς and σ."""
    return _case_table().get(character, character)


@cache
def _case_table() -> dict[str, str]:
    case_groups: dict[tuple[str, bool], str] = defaultdict(str)
    for character in map(chr, range(_LAST_CASED_CHARACTER + 1)):
        if character.lower() != character.upper():
            case_groups[character.lower()[0].upper(), character.isalnum()] += character
    return {
        character: variants
        for variants in case_groups.values()
        for character in variants
    }
