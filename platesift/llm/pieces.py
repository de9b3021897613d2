"""SentencePiece BPE encoding by dynamic programming over prefixes.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that encoding the pair alone yields the same two pieces. Exactly one of the
pieces ending at a position is therefore compatible with the last piece of the preceding prefix,
and it becomes the last piece of the longer prefix's encoding.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from platesift.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    strings_from_offsets,
    utf8_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# Texts are processed in slices of this size; each distinct word is encoded once per slice.
TABLE_BYTES = 2 * 2**20

_SPACE_MARK = "▁"
_CACHE_BITS = 20
_MIN_VECTORIZED_WORDS = 24
_PROBE_TEXT = (
    " Unbelievably,  the ﬁrst naïve tokenizers\nmisunderstood 1234 \U0001f9ea words "
)


def read_model(path: str | None = None) -> bytes:
    """Read and validate a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    load_model(content)
    return content


@lru_cache(maxsize=2)
def load_model(content: bytes) -> PieceModel:
    """Build and validate the model's lookup tables, cached per process."""
    processor = SentencePieceProcessor(model_proto=content)
    model = PieceModel(processor)
    (probe_ids,) = (
        model.table(with_leading_space(pa.array([_PROBE_TEXT]))).ids().to_pylist()
    )
    if probe_ids != processor.encode(_PROBE_TEXT):
        raise ValueError(
            "the model must be BPE, add a leading space and not normalise texts"
        )
    return model


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Replace U+2581 with a space and prepend a space to non-empty texts, as the model expects."""
    texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
    return pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
    )


class PieceModel:
    """Vocabulary tables with U+2581 mapped to space. ``unknown`` also marks the start of a word."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self.unknown = processor.unk_id()
        self.texts = [
            (
                ""
                if any(check(i) for check in special_checks)
                else processor.id_to_piece(i)
            )
            for i in piece_ids
        ]
        self.texts = [text.replace(_SPACE_MARK, " ") for text in self.texts]
        self.ids = {text: i for i, text in enumerate(self.texts) if text}
        self.scores = {text: processor.get_score(i) for text, i in self.ids.items()}
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        if self.unknown in self.byte_ids or any(
            " " in text.lstrip(" ") for text in self.ids
        ):
            raise ValueError(
                "the model needs byte fallback, and no piece may span two words"
            )

        self.lengths = np.array([max(len(text), 1) for text in self.texts])
        self.shorter = np.array([self._longest_ending(text[1:]) for text in self.texts])
        self._openings = sorted(
            {text[:end] for text in self.ids for end in range(len(text) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._openings)}
        self.longest = np.array(
            [self._longest_ending(prefix) for prefix in self._openings]
        )
        self.step, self.fits = _PairCache(self._step), _PairCache(self._fits)

    def table(self, texts: pa.Array) -> PrefixTable:
        return PrefixTable(self, texts)

    def _longest_ending(self, text: str) -> int:
        suffixes = (text[start:] for start in range(len(text)))
        return next(
            (self.ids[suffix] for suffix in suffixes if suffix in self.ids),
            self.unknown,
        )

    def _step(self, state: int, code_point: int) -> int:
        """Return the next state: the longest suffix of the input that is a prefix of some piece."""
        text = self._openings[state] + chr(code_point)
        while text not in self._states:
            text = text[1:]
        return self._states[text]

    def _fits(self, prev_piece: int, piece: int) -> int:
        """Check whether BPE-merging both pieces' characters yields the same two pieces."""
        expected = [self.texts[prev_piece], self.texts[piece]]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols == list(filter(None, expected))


class PrefixTable:
    """Dynamic programming table of the last piece and token count for every prefix of each text.

    Pieces never cross word boundaries, so the recurrence is vectorized over the distinct words,
    advancing all of them one character at a time.
    """

    def __init__(self, model: PieceModel, texts: pa.Array) -> None:
        data, text_offsets = utf8_bytes(texts)
        is_space = data == 32
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = strings_from_offsets(data, word_offsets).dictionary_encode()
        dictionary_text = utf8_bytes(words.dictionary)[0].tobytes().decode()

        self._model = model
        self._words = words.indices
        self._first_word = np.searchsorted(word_offsets, text_offsets)
        self._offsets = lengths_to_offsets(pc.utf8_length(words.dictionary).to_numpy())
        self._characters = np.frombuffer(dictionary_text.encode("utf-32-le"), np.uint32)
        self._widths = 1 + np.digitize(self._characters, [0x80, 0x800, 0x10000]).astype(
            np.int8
        )
        self._last = np.zeros(len(dictionary_text), np.int32)
        self._counts = np.zeros(len(dictionary_text), np.int32)
        self._fill()

    def counts(self) -> pa.ListArray:
        """Return the token count for every non-empty prefix of each text."""
        deltas = np.diff(self._counts, prepend=np.int32(0))
        deltas[self._offsets[:-1]] = self._counts[self._offsets[:-1]]
        per_text = self._per_text(self._offsets, deltas)
        offsets = per_text.offsets.to_numpy()
        deltas = per_text.values.to_numpy()
        cumulative = np.concatenate(
            [np.zeros(1, np.int32), np.cumsum(deltas, dtype=np.int32)]
        )
        return to_list_array(
            offsets,
            cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)),
        )

    def last_lengths(self) -> pa.ListArray:
        """Return the last piece's length in characters for every non-empty prefix of each text."""
        return self._per_text(
            self._offsets, self._model.lengths[self._last].astype(np.int16)
        )

    def ids(self) -> pa.ListArray:
        """Return each text's token ids by backtracking from its end."""
        model = self._model
        is_token_end = np.zeros(len(self._last), bool)
        positions = self._offsets[1:] - 1
        starts = self._offsets[:-1]
        while len(positions):
            is_token_end[positions] = True
            positions = positions - model.lengths[self._last[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        pieces = self._last[is_token_end]
        is_unknown = pieces == model.unknown
        ids = np.repeat(pieces, np.where(is_unknown, self._widths[is_token_end], 1))
        fallback_bytes = (
            self._characters[is_token_end][is_unknown]
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids[ids == model.unknown] = model.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return self._per_text(
            lengths_to_offsets(self._counts[self._offsets[1:] - 1]), ids
        )

    def _per_text(self, offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
        """Expand the distinct words' values into one list per text, in original word order."""
        per_word = to_list_array(offsets, values).take(self._words)
        return to_list_array(
            per_word.offsets.to_numpy()[self._first_word], per_word.values
        )

    def _fill(self) -> None:
        model = self._model
        last_pieces = self._last
        counts = self._counts
        positions = self._offsets[:-1]
        ends = self._offsets[1:]
        states = np.zeros(len(positions), np.int32)
        depth = 0
        while len(positions) >= _MIN_VECTORIZED_WORDS:
            states = model.step.many(states, self._characters[positions])
            pending, pieces = positions, model.longest[states]
            while len(pending):
                lengths = model.lengths[pieces]
                has_prev = lengths <= depth
                prev_pos = pending - lengths
                last_pieces[pending] = pieces
                n_tokens = np.where(pieces == model.unknown, self._widths[pending], 1)
                counts[pending] = counts[prev_pos] * has_prev + n_tokens
                compatible = model.fits.many(
                    np.where(has_prev, last_pieces[prev_pos], model.unknown), pieces
                )
                failed = np.flatnonzero(compatible == 0)
                pending = pending[failed]
                pieces = model.shorter[pieces[failed]]
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
            depth = depth + 1
        for pos, end, state in zip(positions.tolist(), ends.tolist(), states.tolist()):
            self._finish_word(pos - depth, pos, end, state)

    def _finish_word(self, word_start: int, start: int, end: int, state: int) -> None:
        """Finish one word with a scalar loop when too few remain to benefit from vectorization."""
        model = self._model
        next_state = model.step.one
        is_compatible = model.fits.one
        unknown_id = model.unknown
        code_points = memoryview(self._characters)
        widths = memoryview(self._widths)
        last_pieces = memoryview(self._last)
        counts = memoryview(self._counts)
        longest, shorter, lengths = map(
            memoryview, (model.longest, model.shorter, model.lengths)
        )
        for pos in range(start, end):
            state = next_state(state, code_points[pos])
            piece = longest[state]
            while True:
                prev_pos = pos - lengths[piece]
                if is_compatible(
                    last_pieces[prev_pos] if prev_pos >= word_start else unknown_id,
                    piece,
                ):
                    break
                piece = shorter[piece]
            n_tokens = widths[pos] if piece == unknown_id else 1
            last_pieces[pos], counts[pos] = piece, n_tokens + (
                counts[prev_pos] if prev_pos >= word_start else 0
            )


class _PairCache:
    """Fixed-size cache that memoizes a function of two 21-bit integers.

    Each slot packs both arguments and the result into one 63-bit integer.
    """

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self.one = lru_cache(maxsize=2**14)(function)
        self._slots = np.full(2**_CACHE_BITS, -1)

    def many(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 21 | second
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._slots[slots]
        misses = np.flatnonzero(entries >> 21 != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = np.array(
                [self.one(*divmod(key, 2**21)) for key in new_keys.tolist()]
            )
            self._slots[slots[misses]] = entries[misses] = (new_keys << 21 | results)[
                inverse
            ]
        return entries & (2**21 - 1)
