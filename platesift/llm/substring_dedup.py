"""Remove passages duplicated from earlier documents, using relative Lempel-Ziv parsing.

A window is ``min_words`` consecutive words, and its anchor is its minimum n-gram hash (minimizer).
Documents are split into overlapping blocks, each a run of windows with the same anchor. Identical
windows have identical anchors, so indexing blocks by anchor finds every possible reference for a
block. Each block is greedily factorised against blocks of earlier documents with the same anchor.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platesift.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    sliding_reduce,
    window_hashes,
)
from platesift.llm.cluster import (
    skew_safe_join,
    map_groups,
    map_texts,
    stored,
    sanitize_text,
)
from platesift.llm.words import TokenizedTexts, tokenize_on_whitespace

ANCHOR_WORDS = 8
WINDOWS_PER_BLOCK = 256
BLOCKS_PER_SHARD = 1_000

_TEXT_KEY = ["doc", "text_hash"]
_FACTOR_COLUMNS = [*_TEXT_KEY, "start", "end", "source_doc", "source_start"]


def find_repeated_factors(
    documents: DataFrame,
    min_words: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return factors covering every window that also occurs in a document with a smaller id.

    In each row, words ``[start, end)`` of document ``doc`` match the words beginning at
    ``source_start`` in ``source_doc``. ``text_hash`` distinguishes texts that share an id.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = _prepare_texts(documents, id_column, text_column).where(
        F.col("doc").isNotNull()
    )
    list_anchors = partial(_list_anchors, min_words)
    anchor_index = stored(
        map_texts(texts.drop("text_hash"), list_anchors, "anchor long, doc long")
    )
    anchor_stats = anchor_index.groupBy("anchor").agg(
        F.ceil(F.count("*") / BLOCKS_PER_SHARD).alias("shards"),
        (F.min("doc") < F.max("doc")).alias("shared"),
    )
    shared_anchors = skew_safe_join(
        anchor_index,
        stored(anchor_stats.where("shared").drop("shared")),
        ["anchor"],
        "inner",
    )
    anchors_by_doc = shared_anchors.groupBy("doc").agg(
        F.collect_set(F.struct("anchor", "shards")).alias("wanted")
    )
    blocks = map_texts(
        texts.join(anchors_by_doc, "doc"),
        partial(_extract_candidate_blocks, min_words),
        "shard long, split boolean, doc long, text_hash long, start long, text string",
    )
    schema = ", ".join(f"{name} long" for name in [*_FACTOR_COLUMNS, "seed", "check"])
    parsed = map_groups(blocks, "shard", partial(_factorise, min_words), schema)

    # The blocks of a hot anchor are spread across shards. A window with no reference in its own
    # shard may have one in another shard, where that reference is also emitted as a literal.
    earliest = F.min(F.struct("doc", "start")).over(Window.partitionBy("seed", "check"))
    source_columns = {
        f"source_{n}": F.coalesce(f"source_{n}", earliest[n]) for n in ("doc", "start")
    }
    return (
        parsed.withColumns(source_columns)
        .where("source_doc < doc")
        .select(_FACTOR_COLUMNS)
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns one row per input row: integer id, ``n_words``, ``n_removed``, ``spans`` and ``text``.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a smaller id. Words are split on ASCII whitespace and compared by 64-bit hash. ``spans``
    holds the removed word index ranges, and ``text`` the remaining words joined by single spaces.

    Null text has no words. Repeats within a document are kept. Rows with the same id are not
    deduplicated against each other, and each is evaluated on its own text. A row with a null id has
    no words removed and is never used as a reference. Other columns are ignored, and empty input
    returns an empty result.
    """
    factors = find_repeated_factors(
        documents, min_words, id_column=id_column, text_column=text_column
    )
    span_window = Window.partitionBy(_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        factors.select(*_TEXT_KEY, "start", "end")
        .repartition("doc")
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(span_window))
        .groupBy(*_TEXT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(_TEXT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
        .groupBy("doc")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("text_hash", "spans"))).alias(
                "by_text"
            )
        )
    )
    # This join reuses the shuffle of the block extraction join (same left side and join key).
    texts = _prepare_texts(documents, id_column, text_column)
    with_spans = texts.where(F.col("doc").isNotNull()).join(spans, "doc", "left")
    with_spans = with_spans.unionByName(
        texts.where(F.col("doc").isNull()), allowMissingColumns=True
    )
    text_spans = F.coalesce(F.try_element_at("by_text", "text_hash"), F.array())
    return map_texts(
        with_spans.select("doc", "text", text_spans.alias("spans")),
        _remove_spans,
        "doc long, n_words long, n_removed long, spans array<struct<start long, end long>>, "
        "text string",
    ).withColumnRenamed("doc", id_column)


def _prepare_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = sanitize_text(text_column)
    return documents.select(
        F.col(id_column).cast("long").alias("doc"),
        F.xxhash64(text_column).alias("text_hash"),
        text.alias("text"),
    )


@dataclass(frozen=True)
class _Blocks:
    """Per-block arrays: source row, anchor, and first and last word index within the batch."""

    row: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, width: int) -> _Blocks:
        ngram_size = min(ANCHOR_WORDS, width)
        window_counts = np.maximum(words.counts - width + 1, 0)
        window_starts = ranges(words.offsets[:-1], window_counts)
        ngram_hashes = window_hashes(words.hashes, ngram_size)
        anchors = sliding_reduce(ngram_hashes, width - ngram_size + 1, np.minimum)[
            window_starts
        ]
        is_boundary = np.ones(len(window_starts) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[lengths_to_offsets(window_counts)] = True
        run_bounds = np.flatnonzero(is_boundary)
        for long_run in np.flatnonzero(np.diff(run_bounds) > WINDOWS_PER_BLOCK):
            is_boundary[
                run_bounds[long_run] : run_bounds[long_run + 1] : WINDOWS_PER_BLOCK
            ] = True
        block_bounds = np.flatnonzero(is_boundary)
        first = window_starts[block_bounds[:-1]]
        last = window_starts[block_bounds[1:] - 1] + width - 1
        row = np.searchsorted(words.offsets, first, "right") - 1
        return cls(row, anchors[block_bounds[:-1]].view(np.int64), first, last)


def _list_anchors(width: int, documents: pa.RecordBatch) -> pa.RecordBatch:
    blocks = _Blocks.of(tokenize_on_whitespace(documents["text"]), width)
    return pa.record_batch(
        {"anchor": blocks.anchor, "doc": documents["doc"].take(blocks.row)}
    )


def _extract_candidate_blocks(width: int, documents: pa.RecordBatch) -> pa.RecordBatch:
    """Extract blocks whose anchor occurs in another document, assigning each to an anchor shard."""
    words = tokenize_on_whitespace(documents["text"])
    blocks = _Blocks.of(words, width)
    shared_anchors = documents["wanted"].flatten()
    anchors, unique_indices = np.unique(
        shared_anchors.field("anchor").to_numpy(), return_index=True
    )
    anchor_indices = pd.Index(anchors).get_indexer(blocks.anchor)
    is_candidate = anchor_indices >= 0
    shard_counts = (
        shared_anchors.field("shards")
        .to_numpy()[unique_indices[anchor_indices[is_candidate]]]
        .astype(np.uint64)
    )
    row = blocks.row[is_candidate]
    first = blocks.first[is_candidate]
    last = blocks.last[is_candidate]
    doc = documents["doc"].to_numpy()[row]
    start = first - words.offsets[row]
    salt = (
        mix64(doc.view(np.uint64) * GOLDEN_GAMMA + start.view(np.uint64)) % shard_counts
    )
    data = words.data.tobytes()
    byte_ranges = zip(words.starts[first].tolist(), words.ends[last].tolist())
    return pa.record_batch(
        {
            "shard": blocks.anchor[is_candidate] + salt.view(np.int64),
            "split": shard_counts > 1,
            "doc": doc,
            "text_hash": documents["text_hash"].take(row),
            "start": start,
            "text": pa.array(
                [data[low:high] for low, high in byte_ranges], pa.string()
            ),
        }
    )


def _factorise(width: int, blocks: pa.RecordBatch) -> pa.RecordBatch:
    """Parse all blocks in a batch of shards against earlier documents, one factor per iteration.

    A factor starts at the next window with an earlier reference and extends while the words match.
    Parsing resumes ``width - 1`` words before the factor's end, since a window that crosses this
    boundary may match another reference. In split shards, windows without a reference are also
    returned, as literals with a null source. ``seed`` and ``check`` form a literal's 128-bit
    fingerprint; a factor's ``check`` is its document id, so it is not grouped with other documents.
    """
    blocks = blocks.sort_by([("doc", "ascending"), ("start", "ascending")])
    words = tokenize_on_whitespace(blocks["text"])
    hashes = words.hashes
    block_ends = words.offsets[1:]
    block_ids = np.repeat(np.arange(len(blocks)), words.counts)
    doc_ids = blocks["doc"].to_numpy()[block_ids]
    word_positions = ranges(blocks["start"].to_numpy(), words.counts)

    window_starts = ranges(words.offsets[:-1], words.counts - width + 1)
    seeds = window_hashes(hashes, width)
    codes, _ = pd.factorize(seeds[window_starts])
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    references = window_starts[is_first][codes]
    is_duplicate = doc_ids[references] < doc_ids[window_starts]
    targets = np.append(window_starts[is_duplicate], len(hashes))
    sources = references[is_duplicate]

    factors = []
    cursor, limit = words.offsets[:-1], block_ends
    while len(cursor):
        next_match = np.searchsorted(targets, cursor)
        in_block = targets[next_match] < limit
        next_match = next_match[in_block]
        limit = limit[in_block]
        target = targets[next_match]
        source = sources[next_match]
        max_length = np.minimum(limit - target, block_ends[block_ids[source]] - source)
        pair_offsets = lengths_to_offsets(max_length)
        mismatches = np.flatnonzero(
            hashes[ranges(target, max_length)] != hashes[ranges(source, max_length)]
        )
        next_mismatch = np.append(mismatches, pair_offsets[-1])[
            np.searchsorted(mismatches, pair_offsets[:-1])
        ]
        length = np.minimum(next_mismatch - pair_offsets[:-1], max_length)
        factors.append(np.stack([target, length, source])[:, length >= width])
        cursor = target + np.maximum(length - width, 0) + 1

    is_split = blocks["split"].to_numpy(zero_copy_only=False)
    literals = window_starts[~is_duplicate & is_split[block_ids[window_starts]]]
    factors.append(np.stack([literals, np.full_like(literals, width), literals]))
    target, length, source = np.hstack(factors)
    is_literal = target == source
    checks = doc_ids[target]
    if len(literals):
        checks[is_literal] = window_hashes(mix64(hashes), width)[literals].view(
            np.int64
        )
    return pa.record_batch(
        {
            "doc": doc_ids[target],
            "text_hash": blocks["text_hash"].take(block_ids[target]),
            "start": word_positions[target],
            "end": word_positions[target] + length,
            "source_doc": pa.array(doc_ids[source], mask=is_literal),
            "source_start": pa.array(word_positions[source], mask=is_literal),
            "seed": seeds[target].view(np.int64),
            "check": checks,
        }
    )


def _remove_spans(documents: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_on_whitespace(documents["text"])
    spans = documents["spans"].flatten()
    start = spans.field("start").to_numpy()
    end = spans.field("end").to_numpy()
    doc_offsets = np.repeat(
        words.offsets[:-1], documents["spans"].value_lengths().to_numpy()
    )
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[ranges(doc_offsets + start, end - start)] = False
    offsets = lengths_to_offsets(keep_mask)[words.offsets]
    return pa.record_batch(
        {
            "doc": documents["doc"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(offsets),
            "spans": documents["spans"],
            "text": pc.binary_join(
                to_list_array(offsets, words.strings().filter(keep_mask)), " "
            ),
        }
    )
