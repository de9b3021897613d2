"""Score text toxicity per clause, using a lexicon and a logistic regression fitted to labels."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platesift.llm.arrays import to_list_array, ranges, run_offsets, window_hashes
from platesift.llm.clause_grammar import (
    ENGLISH_LEXICON,
    GRAMMAR,
    QUOTE_MARKS,
    STOP_MARKS,
    Symbol,
)
from platesift.llm.cluster import (
    map_texts,
    make_text_udf,
    with_join_hint,
    stored,
    sanitize_text,
)
from platesift.llm.words import tokenize_alphanumeric

THRESHOLD = 0.7
STEM_LENGTHS = range(3, 9)

# Thresholds for learning an insult: the minimum toxic-to-clean frequency ratio, the minimum number
# of toxic texts containing it, and the maximum probability of that association arising by chance.
_MIN_RATE_RATIO = 6
_MIN_TEXTS = 3
_SIGNIFICANCE_LEVEL = 1e-6
_MAX_CANDIDATES = 5_000
_MAX_HITS_PER_ENTRY = 4
_TARGET_HITS_PER_TEXT = 8
_REGULARIZATION_STRENGTH = 0.02

_FIXED_SYMBOLS = {
    **{
        word: symbol
        for symbol, words in ENGLISH_LEXICON.items()
        for word in words.split()
    },
    **dict.fromkeys(STOP_MARKS, Symbol.STOP),
    **dict.fromkeys(QUOTE_MARKS, Symbol.QUOTE),
}


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier.

    ``insults`` extends the built-in English lexicon; an entry ending in ``*`` is a stem.

    ``weights`` are logistic regression coefficients for the features from :meth:`evidence`. With
    the defaults, one targeted English insult or threat makes a text toxic. Learned entries are less
    reliable, so they must occur at a high density.
    """

    insults: tuple[str, ...] = ()
    weights: tuple[float, ...] = (-4.0, 5.0, 5.0, 3.0, 6.0)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the feature matrix, with one row per text.

        The features are an intercept of 1, the maximum and total score of clauses with an English
        insult or threat, and the total score and score per 100 words of the other clauses. The last
        three are log-scaled.
        """
        tokens = tokenize_alphanumeric(texts, STOP_MARKS + QUOTE_MARKS)
        symbols, is_learned = self._symbols(tokens.strings())
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:] = symbols == Symbol.STOP
        is_boundary[tokens.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        triggers = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        clauses, trigger_to_clause = np.unique(
            np.searchsorted(boundaries, triggers, "right"), return_inverse=True
        )
        is_builtin_insult = (symbols[triggers] == Symbol.INSULT) & ~is_learned[triggers]
        is_english = (np.bincount(trigger_to_clause, is_builtin_insult) > 0) | (
            np.bincount(trigger_to_clause, is_learned[triggers]) == 0
        )
        starts = boundaries[clauses - 1]
        ends = boundaries[clauses]
        text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1

        # A quotation opened in an earlier clause carries over only if it is eventually closed.
        quotes = np.flatnonzero(symbols == Symbol.QUOTE)
        positions = tokens.offsets[text_idx], starts, tokens.offsets[text_idx + 1]
        before_text, before_clause, before_end = np.searchsorted(quotes, positions)
        is_quoted = ((before_clause - before_text) % 2 == 1) & (
            before_end > before_clause
        )
        symbol_bytes = symbols.tobytes()
        open_quote = bytes([Symbol.QUOTE])
        scores = [
            _clause_score(open_quote * in_quote + symbol_bytes[start:end])
            for in_quote, start, end in zip(
                is_quoted.tolist(), starts.tolist(), ends.tolist()
            )
        ]
        english_max = np.zeros(len(texts))
        np.maximum.at(english_max, text_idx, is_english * scores)
        english_sum, learned_sum = (
            np.bincount(text_idx, mask * scores, len(texts))
            for mask in (is_english, ~is_english)
        )
        density = 100 * learned_sum / np.maximum(tokens.counts, 1)
        return np.column_stack(
            [
                np.ones(len(texts)),
                english_max,
                *np.log1p([english_sum, learned_sum, density]),
            ]
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(self.evidence(texts) @ self.weights))

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's grammar symbol and whether it comes from a learned entry."""
        encoded = words.dictionary_encode()
        symbol_idx = pc.index_in(
            encoded.dictionary, pa.array(list(_FIXED_SYMBOLS))
        ).fill_null(-1)
        symbols = np.array([*_FIXED_SYMBOLS.values(), Symbol.WORD], np.uint8)[
            symbol_idx.to_numpy()
        ]
        is_learned = (_get_entry_indices(encoded.dictionary, self.insults) >= 0).any(
            axis=0
        )
        is_learned &= symbols == Symbol.WORD
        symbols[is_learned] = Symbol.INSULT
        return (
            symbols[encoded.indices.to_numpy()],
            is_learned[encoded.indices.to_numpy()],
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn additional insults and model weights from at most ``rows_per_class`` rows per label.

    Rows are sampled by a hash of their id, and near-duplicates count once. A word or stem becomes
    an insult if it is far more frequent in toxic texts and adds coverage beyond the insults already
    selected. Only the top 5,000 candidates in the sample are considered.

    Labels other than 0 and 1, null ids and ids without a document are ignored. An id with both
    labels counts in both classes. If either class is missing, the default model is returned.
    """
    labeled_ids = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")
    )
    labeled_ids = labeled_ids.dropna().distinct().orderBy(F.xxhash64("id"))
    class_samples = [
        labeled_ids.filter(F.col("toxic") == label).limit(rows_per_class)
        for label in (0, 1)
    ]
    texts = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    minhash_udf = make_text_udf(documents.sparkSession, _compute_minhashes, "long")
    sample = texts.join(
        with_join_hint(stored(class_samples[0].union(class_samples[1]))), "id"
    )
    sample = stored(
        sample.select("toxic", "text", minhash_udf("text").alias("family"))
        .groupBy("toxic", "family")
        .agg(F.min("text").alias("text"))
    )
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel()

    model = ToxicityModel(
        _learn_insults(sample, odds=class_counts[1] / class_counts[0])
    )
    schema = "toxic int, evidence array<double>"
    rows = map_texts(sample, partial(_extract_features, model), schema).toArrow()
    features = (
        rows["evidence"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return replace(
        model,
        weights=_fit_logistic_regression(
            features, rows["toxic"].to_numpy(), model.weights
        ),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed solely from each row's full text.

    Null and empty texts have no abusive clause and score the same as any other clean text.
    Duplicate rows are preserved. Other columns pass through, and an existing ``score`` is replaced.
    """
    return documents.withColumn("score", _score_column(documents, model, text_column))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that :func:`score_toxicity` scores below ``threshold``, preserving the schema."""
    return documents.filter(_score_column(documents, model, text_column) < threshold)


def _score_column(
    documents: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    return make_text_udf(documents.sparkSession, model.scores, "double")(
        sanitize_text(text_column)
    )


def _clause_score(symbols: bytes) -> float:
    return (_cached_clause_score if len(symbols) <= 64 else GRAMMAR.best_weight)(
        symbols
    )


@lru_cache(maxsize=2**16)
def _cached_clause_score(symbols: bytes) -> float:
    return GRAMMAR.best_weight(symbols)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _get_word_forms(words: pa.Array, stem_lengths: Sequence[int]) -> list[pa.Array]:
    """Return the words and their stems of each length, with null where a word is too short."""
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            ),
            None,
        )
        for length in stem_lengths
    ]
    return [words, *stems]


def _get_entry_indices(words: pa.Array, entries: Sequence[str]) -> np.ndarray:
    """Return the index of the matching entry for each form of each word, or -1 if none matches."""
    stem_lengths = sorted({len(entry) - 1 for entry in entries if entry.endswith("*")})
    lexicon = pa.array(entries, pa.string())
    return np.stack(
        [
            pc.index_in(form, lexicon).fill_null(-1)
            for form in _get_word_forms(words, stem_lengths)
        ]
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's word trigrams, which near-duplicates usually share."""
    tokens = tokenize_alphanumeric(texts)
    trigrams = window_hashes(tokens.hashes, 3).view(np.int64)
    unigrams = tokens.hashes.view(np.int64)
    spans = zip(tokens.offsets.tolist(), tokens.offsets[1:].tolist())
    minhashes = [
        trigrams[a : b - 2].min() if b - a > 2 else unigrams[a:b].sum()
        for a, b in spans
    ]
    return pa.array(minhashes, pa.int64())


def _count_forms(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count the toxic texts containing each word or stem, and its capped hits in each class."""
    tokens = tokenize_alphanumeric(rows["text"])
    encoded = tokens.strings().dictionary_encode()
    forms = pa.concat_arrays(
        _get_word_forms(encoded.dictionary, STEM_LENGTHS)
    ).dictionary_encode()
    form_ids = forms.indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    form_ids = form_ids[:, encoded.indices.to_numpy()]
    pairs = np.sort(
        (np.repeat(np.arange(len(rows)), tokens.counts) << 32 | form_ids)[form_ids >= 0]
    )
    offsets = run_offsets(pairs)
    pairs, hits = pairs[offsets[:-1]], np.minimum(np.diff(offsets), _MAX_HITS_PER_ENTRY)
    is_toxic = rows["toxic"].to_numpy()[pairs >> 32] == 1
    counts = (
        np.bincount(pairs & 0xFFFFFFFF, weights, len(forms.dictionary)).astype(np.int64)
        for weights in (is_toxic, hits * is_toxic, hits * ~is_toxic)
    )
    return pa.record_batch(
        [forms.dictionary, *counts], ["form", "texts", "toxic", "clean"]
    )


def _find_entries(entries: Sequence[str], rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the first ``_MAX_HITS_PER_ENTRY`` matches of each entry in each text."""
    tokens = tokenize_alphanumeric(rows["text"])
    encoded = tokens.strings().dictionary_encode()
    matches = _get_entry_indices(encoded.dictionary, entries)[
        :, encoded.indices.to_numpy()
    ]
    entry_idx = matches[matches >= 0]
    word_idx = np.nonzero(matches >= 0)[1]
    text_idx = np.searchsorted(tokens.offsets, word_idx, "right") - 1
    order = np.lexsort((word_idx, entry_idx, text_idx))
    offsets = run_offsets((text_idx << 32 | entry_idx)[order])
    selected = order[
        ranges(offsets[:-1], np.minimum(np.diff(offsets), _MAX_HITS_PER_ENTRY))
    ]
    minhashes = rows["family"].take(text_idx[selected])
    return pa.record_batch(
        {"family": minhashes, "word": word_idx[selected], "entry": entry_idx[selected]}
    )


def _learn_insults(sample: DataFrame, odds: float) -> tuple[str, ...]:
    """Greedily select the entries that add the most hits to toxic texts still below the hit target.

    ``odds`` is the ratio of toxic to clean texts.
    """
    schema = "form string, texts long, toxic long, clean long"
    clean_hit_cost = _MIN_RATE_RATIO * odds
    min_gain = max(math.log(_SIGNIFICANCE_LEVEL) / math.log(odds / (1 + odds)), 1)
    candidates = (
        map_texts(sample, _count_forms, schema)
        .groupBy("form")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "toxic", "clean")))
        .withColumn("gain", F.col("toxic") - clean_hit_cost * F.col("clean"))
        .filter((F.col("texts") >= _MIN_TEXTS) & (F.col("gain") >= min_gain))
        .filter(~F.col("form").isin(list(_FIXED_SYMBOLS)))
        .orderBy(F.desc("gain"), "form")
        .take(_MAX_CANDIDATES)
    )
    builtin_insults = ENGLISH_LEXICON[Symbol.INSULT].split()
    candidates.sort(key=lambda row: (row.clean, row.form.endswith("*"), -len(row.form)))
    entries = builtin_insults + [row.form for row in candidates]
    penalty = clean_hit_cost * np.array(
        [0] * len(builtin_insults) + [row.clean for row in candidates]
    )
    schema = "family long, word long, entry int"
    hits = map_texts(
        sample.filter("toxic = 1"), partial(_find_entries, entries), schema
    ).toArrow()
    entry_idx = hits["entry"].to_numpy()
    minhashes, text_idx = np.unique(hits["family"].to_numpy(), return_inverse=True)
    word_keys, word_idx = np.unique(
        text_idx << 32 | hits["word"].to_numpy(), return_inverse=True
    )
    pair_keys, pair_idx = np.unique(text_idx << 32 | entry_idx, return_inverse=True)

    learned: list[str] = []
    is_covered = np.zeros(len(word_keys), bool)
    is_covered[word_idx[entry_idx < len(builtin_insults)]] = True
    while True:
        hits_needed = _TARGET_HITS_PER_TEXT - np.bincount(
            word_keys >> 32, is_covered, len(minhashes)
        )
        new_hits = np.bincount(pair_idx, ~is_covered[word_idx]).clip(
            0, hits_needed.clip(0)[pair_keys >> 32]
        )
        gains = np.bincount(pair_keys & 0xFFFFFFFF, new_hits, len(entries)) - penalty
        best_idx = int(gains.argmax())
        if gains[best_idx] < min_gain:
            return tuple(learned)
        learned.append(entries[best_idx])
        is_covered[word_idx[entry_idx == best_idx]] = True


def _extract_features(model: ToxicityModel, rows: pa.RecordBatch) -> pa.RecordBatch:
    offsets = np.arange(len(rows) + 1) * len(model.weights)
    features = to_list_array(offsets, model.evidence(rows["text"]).ravel())
    return pa.record_batch({"toxic": rows["toxic"], "evidence": features})


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float]
) -> tuple:
    """Fit the weights with damped Newton steps and weak L2 regularization towards ``prior``."""
    weights = np.array(prior)
    for _ in range(100):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (scores - labels) + _REGULARIZATION_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * scores * (1 - scores)) @ features
        step = np.linalg.solve(
            hessian + _REGULARIZATION_STRENGTH * np.eye(len(prior)), gradient
        )
        weights -= step / max(1.0, np.abs(step).max())
    return tuple(weights.round(6).tolist())
