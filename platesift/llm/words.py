"""Tokenize a batch of texts without creating a Python object per token."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from platesift.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ranges,
    strings_from_offsets,
    utf8_bytes,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts backed by one byte buffer.

    Token ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins with token ``offsets[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, covering all of its bytes."""
        lengths = self.ends - self.starts
        hashes = (
            mix64(_read(self.data, self.starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            extra_chunk_counts = (lengths[long_idx] - 1) // 8
            chunk_idx = ranges(np.ones_like(extra_chunk_counts), extra_chunk_counts)
            chunk_starts = (
                np.repeat(self.starts[long_idx], extra_chunk_counts) + 8 * chunk_idx
            )
            chunks = _read(
                self.data,
                chunk_starts,
                np.repeat(self.ends[long_idx], extra_chunk_counts) - chunk_starts,
            )
            chunk_hashes = mix64(
                mix64(chunks) + chunk_idx.astype(np.uint64) * GOLDEN_GAMMA
            )
            hashes[long_idx] += np.add.reduceat(
                chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
            )
        return hashes

    def strings(self) -> pa.Array:
        if not len(self.starts):
            return pa.array([], pa.string())
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        tokens_and_gaps = strings_from_offsets(self.data, boundaries)
        return tokens_and_gaps.take(np.arange(0, len(boundaries), 2)).cast(pa.string())


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: space, and tab through carriage return."""
    data, text_offsets = utf8_bytes(texts)
    return _split_tokens(
        data, text_offsets, (data != 32) & (data - 9 > 4), text_offsets
    )


def tokenize_alphanumeric(texts: pa.Array, punctuation: str = "") -> TokenizedTexts:
    """Split texts into lowercase runs of letters and digits in any script.

    Each character of a script written without spaces is a separate token, as is each character in
    ``punctuation``.
    """
    data, text_offsets = utf8_bytes(pc.utf8_lower(texts))
    in_token = (data - 97 < 26) | (data - 48 < 10) | (data > 127)
    breaks = [text_offsets]
    for mark in filter(str.isascii, punctuation):
        positions = np.flatnonzero(data == ord(mark))
        in_token[positions] = True
        breaks += [positions, positions + 1]

    char_starts = np.flatnonzero(data >= 0xC0)
    byte_lengths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    char_idx, unique_codes = pd.factorize(_read(data, char_starts, byte_lengths))
    characters = [
        int(code).to_bytes(4, "little").rstrip(b"\0").decode() for code in unique_codes
    ]
    is_standalone = np.array(
        [char in punctuation or _is_unspaced_script(char) for char in characters], bool
    )[char_idx]
    is_word_char = np.array(
        [unicodedata.category(char)[0] in "LMN" for char in characters], bool
    )[char_idx]
    is_separator = ~(is_standalone | is_word_char)
    in_token[ranges(char_starts[is_separator], byte_lengths[is_separator])] = False
    breaks += [
        char_starts[is_standalone],
        char_starts[is_standalone] + byte_lengths[is_standalone],
    ]
    return _split_tokens(data, text_offsets, in_token, np.concatenate(breaks))


def _is_unspaced_script(character: str) -> bool:
    return unicodedata.name(character, "").startswith(
        ("CJK", "HIRAGANA", "KATAKANA", "THAI")
    )


def _split_tokens(
    data: np.ndarray, text_offsets: np.ndarray, in_token: np.ndarray, breaks: np.ndarray
) -> TokenizedTexts:
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[breaks] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, text_offsets))


def _read(data: np.ndarray, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to eight bytes from each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    unaligned = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return unaligned[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
