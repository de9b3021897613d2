"""A BM25 inverted index of test items, searched by block-max WAND (Ding and Suel, 2011).

A posting's impact is its BM25 weight normalized by the item's self-match score, so one threshold
works for short and long items. Blocks are item ranges aligned across all posting lists, which
lets a whole batch of queries prune most blocks at once (Dimopoulos et al., 2013).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platesift.llm.arrays import lengths_to_offsets, ranges, run_offsets
from platesift.llm.cluster import skew_safe_join, stored

SATURATION = 1.2
LENGTH_WEIGHT = 0.75
ITEMS_PER_BLOCK = 8

_MAX_BOUNDS_PER_BATCH = 2**21


def build_item_postings(items: DataFrame) -> DataFrame:
    """Build term and impact ``postings`` for each ``(item, words)`` row, most common term first."""
    item_count, mean_length = items.select(
        F.count("*"), F.avg(F.array_size("words"))
    ).first()
    term_freqs = (
        items.select(
            "item",
            F.array_size("words").alias("length"),
            F.explode("words").alias("term"),
        )
        .groupBy("item", "length", "term")
        .agg(F.count("*").alias("uses"))
    )
    doc_freqs = stored(term_freqs.groupBy("term").agg(F.count("*").alias("holders")))
    idf = F.log1p((item_count - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (mean_length or 1)
    )
    weight = (
        idf
        * F.col("uses")
        * (SATURATION + 1)
        / (F.col("uses") + SATURATION * length_norm)
    )
    posting = F.struct("holders", "term", "impact")
    return (
        skew_safe_join(term_freqs, doc_freqs, ["term"], "inner")
        .withColumn("impact", weight / F.sum(weight).over(Window.partitionBy("item")))
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(posting), asc=False).alias("postings"))
    )


class ItemIndex:
    """Finds every item scoring at least ``threshold`` for a query. Item IDs are row indices."""

    def __init__(self, postings: pa.ListArray, threshold: float) -> None:
        sizes = postings.value_lengths().to_numpy()
        items = np.repeat(np.arange(len(postings)), sizes)
        impacts = postings.flatten().field("impact").to_numpy()
        terms, hashes = pd.factorize(postings.flatten().field("term").to_numpy())
        self._threshold = threshold
        self._terms = pd.Index(hashes.view(np.uint64))
        self._blocks = -(-len(postings) // ITEMS_PER_BLOCK)

        # Nearly every query contains an item's most common terms. Assume they match, up to half the
        # threshold, to avoid scanning their long posting lists during block pruning.
        cumulative_impacts = np.cumsum(impacts)
        cumulative_impacts -= np.repeat(
            (cumulative_impacts - impacts)[lengths_to_offsets(sizes)[:-1]], sizes
        )
        is_common = cumulative_impacts < threshold / 2
        self._granted = np.zeros(self._blocks)
        assumed_scores = np.bincount(items, impacts * is_common)
        np.maximum.at(
            self._granted, np.arange(len(postings)) // ITEMS_PER_BLOCK, assumed_scores
        )

        order = np.lexsort((items, terms))
        terms = terms[order]
        self._items = items[order]
        self._impacts = impacts[order]
        self._offsets = np.searchsorted(terms, np.arange(len(hashes) + 1))
        blocks = self._items // ITEMS_PER_BLOCK
        block_offsets = run_offsets(terms * self._blocks + blocks)
        self._maxima = np.repeat(
            np.maximum.reduceat(self._impacts, block_offsets[:-1]),
            np.diff(block_offsets),
        )
        rare_maxima = np.maximum.reduceat(
            self._impacts * ~is_common[order], block_offsets[:-1]
        )
        rare_starts = block_offsets[:-1][rare_maxima > 0]
        self._rare_maxima = rare_maxima[rare_maxima > 0]
        self._rare_blocks = blocks[rare_starts]
        self._rare_offsets = np.searchsorted(
            terms[rare_starts], np.arange(len(hashes) + 1)
        )

    def search(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, item, score)`` matches for queries given as ranges of word hashes."""
        terms = self._terms.get_indexer(hashes)
        known_positions = np.flatnonzero(terms >= 0)
        known_starts = np.searchsorted(known_positions, starts)
        known_stops = np.searchsorted(known_positions, starts + lengths)
        query_ids = np.repeat(np.arange(len(starts)), known_stops - known_starts)
        pairs = np.sort(
            query_ids << 32
            | terms[known_positions][ranges(known_starts, known_stops - known_starts)]
        )
        pairs = pairs[run_offsets(pairs)[:-1]]
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        offsets = np.searchsorted(queries, np.arange(len(starts) + 1))

        batch_size = max(_MAX_BOUNDS_PER_BATCH // self._blocks, 1)
        for low, high in pairwise([*offsets[:-1:batch_size], offsets[-1]]):
            for query, block in self._live_blocks(queries[low:high], terms[low:high]):
                query_terms = terms[offsets[query] : offsets[query + 1]].tolist()
                for item, score in self._wand(query_terms, block):
                    yield query, item, score

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the ``(query, block)`` pairs whose score upper bound reaches the threshold."""
        if len(queries):
            starts = self._rare_offsets[terms]
            sizes = self._rare_offsets[terms + 1] - starts
            indices = ranges(starts, sizes)
            cells = (
                np.repeat(queries - queries[0], sizes) * self._blocks
                + self._rare_blocks[indices]
            )
            cell_count = (queries[-1] - queries[0] + 1) * self._blocks
            bounds = np.bincount(cells, self._rare_maxima[indices], cell_count).reshape(
                -1, self._blocks
            )
            rows, blocks = np.nonzero(bounds + self._granted >= self._threshold - 1e-9)
            yield from zip((rows + queries[0]).tolist(), blocks.tolist())

    def _wand(self, terms: list[int], block: int) -> Iterator[tuple[int, float]]:
        """Traverse the posting lists within one block, skipping to each pivot that could match."""
        items, impacts, maxima, offsets = map(
            memoryview, (self._items, self._impacts, self._maxima, self._offsets)
        )
        target, stop = block * ITEMS_PER_BLOCK, (block + 1) * ITEMS_PER_BLOCK
        min_score = self._threshold - 1e-9
        cursors = [(0, offsets[term], offsets[term + 1]) for term in terms]
        while True:
            advanced = (
                (bisect_left(items, target, pos, end), end) for _, pos, end in cursors
            )
            cursors = sorted(
                (items[pos], pos, end)
                for pos, end in advanced
                if pos < end and items[pos] < stop
            )
            upper_bound = 0.0
            for pivot, pos, _ in cursors:
                upper_bound += maxima[pos]
                if upper_bound >= min_score:
                    break
            else:
                return
            target = pivot
            if cursors[0][0] == pivot:
                score = sum(impacts[pos] for item, pos, _ in cursors if item == pivot)
                if score >= min_score:
                    yield pivot, score
                target += 1
