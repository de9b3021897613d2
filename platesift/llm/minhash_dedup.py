"""Text deduplication with b-bit MinHash (Li and König, 2010) and exact Jaccard verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
    slice_by_bytes,
    window_hashes,
)
from platesift.llm.cluster import (
    skew_safe_join,
    map_texts,
    with_join_hint,
    stored,
    sanitize_text,
)
from platesift.llm.sieve import sparse_join
from platesift.llm.tiles import PairPredicate, find_components_within_groups
from platesift.llm.words import tokenize_on_whitespace

DOCUMENTS_PER_BLOCK = 1_000
SHINGLES_PER_BLOCK = 1_000_000

_SET_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_SKETCH_SCHEMA = (
    "node long, n_shingles long, digest_low long, digest_high long, "
    "buckets array<long>, signature array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketching operations for near-duplicate detection.

    Two texts with Jaccard similarity ``s`` share no band with probability
    ``(1 - s**band_size)**bands``. With the defaults, that is 6e-5 at 0.8 and 3e-7 at 0.85.
    A signature stores the lowest ``bits`` bits of each MinHash value.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    bits: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if (
            min(self.shingle_words, self.bands, self.band_size, self.bits) < 1
            or self.bits > 16
        ):
            raise ValueError("sizes must be positive, and bits at most 16")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size

    @property
    def least_estimate(self) -> float:
        """Candidate cutoff, five standard errors below the threshold to avoid false negatives."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        return self.threshold - 5 * std_error

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array with offsets."""
        words = tokenize_on_whitespace(pc.ascii_lower(texts))
        counts = words.counts
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(counts + padding)
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], counts)] = words.hashes
        sizes = np.maximum(counts - padding, counts > 0)
        shingles = window_hashes(padded, self.shingle_words)[ranges(starts[:-1], sizes)]
        offsets = lengths_to_offsets(sizes)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of MinHash values per shingle set, with zeros for empty sets."""
        min_hashes = np.zeros((len(offsets) - 1, self.hashes), np.uint32)
        nonempty = np.flatnonzero(np.diff(offsets))
        values = (mix64(shingles) >> 32).astype(np.uint32)
        starts = offsets[nonempty]
        coeffs = np.random.default_rng(self.seed).integers(
            0, 2**32, (self.hashes, 2), np.uint32
        )
        permuted = np.empty_like(values)
        for hash_idx, (multiplier, increment) in enumerate(coeffs):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            min_hashes[nonempty, hash_idx] = np.minimum.reduceat(permuted, starts)
        return min_hashes

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's MinHash values into ``bits`` planes of 64-bit words."""
        padded = np.pad(min_hashes, [(0, 0), (0, -self.hashes % 64)])
        planes = np.stack([(padded >> bit) & 1 for bit in range(self.bits)], axis=1)
        return np.packbits(planes.astype(np.uint8), axis=2).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity for signature pairs, correcting for random collisions."""
        mismatches = left[:, 0] ^ right[:, 0]
        for plane in range(1, self.bits):
            mismatches |= left[:, plane] ^ right[:, plane]
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=1) / self.hashes
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def sketch(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = self.shingle_sets(documents["text"])
        min_hashes = self.minima(shingles, offsets)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_size):
            buckets = mix64(
                buckets * GOLDEN_GAMMA + min_hashes[:, row :: self.band_size]
            )

        def compute_set_digests(values: np.ndarray) -> np.ndarray:
            return np.diff(lengths_to_offsets(values.view(np.int64))[offsets])

        def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
            flat = matrix.ravel().view(np.int64)
            return to_list_array(np.arange(len(matrix) + 1) * matrix[0].size, flat)

        return pa.record_batch(
            {
                "node": documents["node"],
                "n_shingles": np.diff(offsets),
                "digest_low": compute_set_digests(shingles),
                "digest_high": compute_set_digests(mix64(shingles)),
                "buckets": matrix_to_list_array(buckets),
                "signature": matrix_to_list_array(self.pack(min_hashes)),
            }
        )

    def signature_test(self, signatures: pa.Array) -> PairPredicate:
        flat = signatures.flatten().to_numpy().view(np.uint64)
        packed = flat.reshape(len(signatures), self.bits, -1)
        cutoff = self.least_estimate
        return lambda left, right: self.estimate(packed[left], packed[right]) >= cutoff

    def exact_test(self, texts: pa.Array) -> PairPredicate:
        parts = [self.shingle_sets(texts[part]) for part in slice_by_bytes(texts)]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
        codes, uniques = pd.factorize(
            np.concatenate([shingles for shingles, _ in parts])
        )
        sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
        in_left = np.zeros(len(uniques), bool)
        threshold = Fraction(self.threshold).limit_denominator(10**6)

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = np.zeros(len(left), np.int64)
            for start, stop in pairwise(run_offsets(left).tolist()):
                left_set, right_indices = sets[left[start]], right[start:stop].tolist()
                in_left[left_set] = True
                overlap[start:stop] = [
                    np.count_nonzero(in_left[sets[i]]) for i in right_indices
                ]
                in_left[left_set] = False
            union = sizes[left] + sizes[right] - overlap
            return (overlap > 0) & (
                threshold.denominator * overlap >= threshold.numerator * union
            )

        return meets_threshold


def find_near_duplicate_clusters(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A to Z lowercased. Two documents match if the Jaccard
    similarity of their shingle sets meets the threshold. ``component_id`` is the smallest id in
    the connected component of matches, and the document with that id is marked ``kept``.

    Identical shingle sets are deduplicated first. Documents that share an LSH band and pass the
    signature filter form candidate groups, and only their texts are shuffled for exact comparison.

    A text shorter than the shingle size counts as one shingle. Null or blank texts have no shingles
    and never match. Rows with a null id never match either, and are kept with a null component.
    Duplicate rows produce duplicate results; different texts with the same id may have their
    matches merged. Other columns are ignored, and empty input produces an empty result.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("node"),
        sanitize_text(text_column).alias("text"),
    )
    sketches = stored(map_texts(texts, minhash.sketch, _SKETCH_SCHEMA))
    is_eligible = F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    by_digest = sketches.where(is_eligible).groupBy(_SET_DIGEST_COLUMNS)
    duplicate_sets = by_digest.agg(
        F.min("node").alias("first"), F.count("*").alias("copies")
    )
    duplicate_sets = stored(duplicate_sets.where("copies > 1").drop("copies"))
    with_canonical_id = skew_safe_join(sketches, duplicate_sets, _SET_DIGEST_COLUMNS)
    with_canonical_id = with_canonical_id.withColumn(
        "original", F.coalesce("first", "node")
    )
    canonical = with_canonical_id.where(is_eligible).where("node = original")

    min_weight = F.lit(1 / DOCUMENTS_PER_BLOCK)
    candidates = find_components_within_groups(
        canonical.select(
            F.explode("buckets").alias("group"), "node", min_weight.alias("weight")
        ),
        sketches.select("node", F.col("signature").alias("payload")),
        minhash.signature_test,
    )
    weight = F.least(
        F.greatest(F.col("n_shingles") / SHINGLES_PER_BLOCK, min_weight), F.lit(1)
    )
    components = find_components_within_groups(
        sketches.join(with_join_hint(candidates), "node").select(
            F.col("component").alias("group"), "node", weight.alias("weight")
        ),
        texts.withColumnRenamed("text", "payload"),
        minhash.exact_test,
    )

    component_id = F.when(is_eligible, F.coalesce("component", "original")).otherwise(
        F.col("node")
    )
    nodes = with_canonical_id.select("node", "n_shingles", "original")
    return skew_safe_join(
        nodes, components.withColumnRenamed("node", "original"), ["original"]
    ).select(
        F.col("node").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`find_near_duplicate_clusters`, with all columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    clusters = find_near_duplicate_clusters(
        documents, minhash, id_column=id_column, text_column=text_column
    )
    id_stats = clusters.groupBy(id_column).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    id_stats = stored(
        id_stats.where("NOT kept OR rows > 1").where(F.col(id_column).isNotNull())
    )
    deduplicated = sparse_join(
        documents, id_stats.select(id_column), id_column, "left_anti"
    )
    duplicate_ids = id_stats.where("kept").select(id_column)
    if not duplicate_ids.isEmpty():
        duplicates = sparse_join(documents, duplicate_ids, id_column, "left_semi")
        deduplicated = deduplicated.unionByName(
            duplicates.dropDuplicates([id_column, text_column])
        )
    return deduplicated
