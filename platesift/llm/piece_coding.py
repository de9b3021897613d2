"""Distributed SentencePiece encoding (a max-plus scan over chunks) and decoding.

An encoding is the best path through the piece lattice. An edge's weight is its negated token count
if the piece is BPE-compatible with the previous one, and negative infinity otherwise. The state at
a chunk boundary is the piece containing the preceding character. Each chunk yields a transfer
matrix from its entry states to its exit states. Multiplying the matrices in a balanced tree
determines the state at every boundary, and each chunk then backtracks its own segment of the path.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from platesift.llm.cluster import map_texts, configure_python_workers, sanitize_text
from platesift.llm.pieces import (
    TABLE_BYTES,
    PieceModel,
    load_model,
    read_model,
    with_leading_space,
)

# The number of characters of a piece before and after a chunk boundary.
State = tuple[int, int]

_START_STATE: State = (0, 0)
_ROW_KEY = ["id", "text_hash"]
_IDS_PER_SLICE = 2**20
# A chunk is added to the prefix table once per possible start offset of its entry piece.
_TYPICAL_ENTRY_STARTS = 4
_MATRIX_TYPE = pa.list_(pa.list_(pa.int64()))


def encode(
    documents: DataFrame,
    model_path: str | None = None,
    *,
    chunk_chars: int = 16_384,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, SentencePiece ``token_ids`` and ``round_trip`` flag for each input row.

    Long texts are split into chunks, possibly mid-word, and distributed across the cluster.
    Single-chunk texts have no boundaries to resolve and are encoded directly, without a shuffle.
    Each task decodes its own output; ``round_trip`` is true if this reproduces the text, treating
    U+2581 as a space.

    Null or empty texts produce no tokens. Rows with null ids and duplicate rows are encoded
    normally. Other columns are ignored, and empty input produces an empty result.
    """
    model_bytes = read_model(model_path)
    margin = int(load_model(model_bytes).lengths.max())
    if chunk_chars < margin:
        raise ValueError(
            f"chunk_chars must be at least {margin}, the length of the longest piece"
        )
    text = sanitize_text(text_column)
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    key_schema = f"id {rows.dtypes[0][1]}, text_hash long"
    is_long = F.octet_length("text") > chunk_chars

    def tokenize(texts: DataFrame, schema: str, whole: bool) -> DataFrame:
        backtrack = partial(_backtrack_tokens, model_bytes, whole)
        token_schema = "token_ids array<int>, round_trip boolean"
        return map_texts(texts, backtrack, f"{schema}, {token_schema}", TABLE_BYTES)

    def resolve_boundaries(matrices: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_boundary_overlaps(row.as_py()) for row in matrices], _MATRIX_TYPE
        )

    chunk_schema = f"{key_schema}, number long, low long, high long, text string"
    chunks = map_texts(
        rows.filter(is_long),
        partial(_split_into_chunks, chunk_chars, margin),
        chunk_schema,
    )
    chunks = (
        chunks.select(F.struct(*_ROW_KEY).alias("row"), "number", "low", "high", "text")
        .repartition("row", "number")
        .groupBy("row", "number", "low", "high", "text")
        .agg(F.count("*").alias("copies"))
    )
    chunk_key_schema = f"row struct<{key_schema}>, number long"
    matrices = map_texts(
        chunks.drop("copies"),
        partial(_transfer_matrices, model_bytes),
        f"{chunk_key_schema}, matrix array<array<long>>",
        TABLE_BYTES // _TYPICAL_ENTRY_STARTS,
    )
    sorted_matrices = F.sort_array(F.collect_list(F.struct("number", "matrix")))[
        "matrix"
    ]
    matrices_by_row = matrices.groupBy("row").agg(sorted_matrices.alias("matrices"))
    overlaps = F.arrow_udf(resolve_boundaries, "array<array<long>>")("matrices")
    boundaries = matrices_by_row.select(
        "row", F.posexplode(overlaps).alias("number", "overhang")
    )
    boundaries = boundaries.withColumn("number", F.col("number").cast("long"))

    start = F.col("low") + F.col("overhang")[0]
    stop = F.col("high") + F.col("overhang")[1]
    aligned_text = F.substring(
        "text", (start + 1).cast("int"), (stop - start).cast("int")
    )
    aligned_chunks = chunks.join(boundaries.hint("shuffle_hash"), ["row", "number"])
    aligned_chunks = aligned_chunks.select(
        "row", "number", "copies", aligned_text.alias("text")
    )
    merged_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("number", "token_ids")))["token_ids"]
    )
    long_texts = (
        tokenize(aligned_chunks, f"{chunk_key_schema}, copies long", False)
        .groupBy("row", "copies")
        .agg(
            merged_ids.alias("token_ids"), F.bool_and("round_trip").alias("round_trip")
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*", "token_ids", "round_trip")
    )
    short_texts = tokenize(rows.filter(~is_long), key_schema, True)
    return (
        short_texts.union(long_texts)
        .drop("text_hash")
        .withColumnRenamed("id", id_column)
    )


def decode(
    encoded: DataFrame,
    model_path: str | None = None,
    *,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``text_column`` with the text decoded from the token ids.

    This inverts :func:`encode`, except that U+2581 decodes to a space, as in SentencePiece. Each
    invalid UTF-8 byte becomes U+FFFD. Null lists and control tokens decode to empty strings, and
    null or out-of-vocabulary ids are treated as the unknown token.
    """
    configure_python_workers(encoded.sparkSession)
    model_bytes = read_model(model_path)

    def decode_batch(ids: pa.Array) -> pa.Array:
        bounds = run_offsets(ids.offsets.to_numpy()[:-1] // _IDS_PER_SLICE).tolist()
        return pa.concat_arrays(
            [
                _decode_token_ids(model_bytes, ids[start:stop])
                for start, stop in pairwise(bounds)
            ]
        )

    ids = F.coalesce(F.col(ids_column), F.array())
    return encoded.withColumn(text_column, F.arrow_udf(decode_batch, "string")(ids))


@dataclass(frozen=True)
class TransferMatrix:
    """A sparse max-plus matrix. Products store their factors and best intermediate states."""

    weights: dict[tuple[State, State], int]
    factors: tuple[TransferMatrix, TransferMatrix] | None = None
    middles: dict[tuple[State, State], State] | None = None

    def __matmul__(self, other: TransferMatrix) -> TransferMatrix:
        transitions = defaultdict(list)
        for (mid, dst), weight in other.weights.items():
            transitions[mid].append((dst, weight))
        weights, backpointers = {}, {}
        for (src, mid), left_weight in self.weights.items():
            for dst, right_weight in transitions[mid]:
                if (src, dst) not in weights or left_weight + right_weight > weights[
                    src, dst
                ]:
                    weights[src, dst], backpointers[src, dst] = (
                        left_weight + right_weight,
                        mid,
                    )
        return TransferMatrix(weights, (self, other), backpointers)

    def path(self, src: State, dst: State) -> Iterator[tuple[State, State]]:
        """Yield each chunk's entry and exit states along the best path from ``src`` to ``dst``."""
        if self.factors is None:
            yield src, dst
        else:
            yield from self.factors[0].path(src, self.middles[src, dst])
            yield from self.factors[1].path(self.middles[src, dst], dst)


def _compute_boundary_overlaps(matrices: list[list[list[int]]]) -> list[list[int]]:
    """Return how far the best path's pieces extend past the start and end of each chunk."""
    level = [
        TransferMatrix(
            {(tuple(cell[:2]), tuple(cell[2:4])): cell[4] for cell in matrix}
        )
        for matrix in matrices
    ]
    while len(level) > 1:
        products = [left @ right for left, right in zip(level[::2], level[1::2])]
        level = products + level[2 * len(products) :]
    (root,) = level
    best_endpoints = max(root.weights, key=root.weights.get)
    return [[src[1], dst[1]] for src, dst in root.path(*best_endpoints)]


def _split_into_chunks(size: int, margin: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Split texts into chunks with a margin on both sides; ``low:high`` excludes the margins."""
    chunks = []
    for row, text in enumerate(with_leading_space(rows["text"]).to_pylist()):
        for chunk_idx, start in enumerate(range(0, len(text), size)):
            offset = max(start - margin, 0)
            stop = min(start + size, len(text))
            chunks.append(
                (
                    row,
                    chunk_idx,
                    start - offset,
                    stop - offset,
                    text[offset : stop + margin],
                )
            )
    row_indices, *columns = map(pa.array, zip(*chunks))
    keys = rows.select(_ROW_KEY).take(row_indices)
    return pa.record_batch(
        [*keys.columns, *columns], [*_ROW_KEY, "number", "low", "high", "text"]
    )


def _transfer_matrices(content: bytes, chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each chunk's finite matrix cells as ``[*entry_state, *exit_state, weight]``.

    The paths from an entry state are the prefix encodings of the text starting at that piece.
    """
    model = load_model(content)
    texts, lows, highs = (chunks[name].to_pylist() for name in ("text", "low", "high"))
    starts = [
        (row, start)
        for row, (text, low) in enumerate(zip(texts, lows))
        for start in _entry_starts(model, text, low)
    ]
    table = model.table(pa.array([texts[row][start:] for row, start in starts]))
    matrices = [[] for _ in texts]
    for (row, start), lengths, counts in zip(
        starts, table.last_lengths(), table.counts()
    ):
        lengths = memoryview(lengths.values.to_numpy())
        counts = counts.values.to_numpy()
        low, high = lows[row] - start, highs[row] - start
        first_word_end = re.match(" *[^ ]*", texts[row][start:]).end()
        for end in range(high, len(lengths) + 1):
            last_piece_start = end - lengths[end - 1]
            if last_piece_start >= high:
                continue
            first_piece_end = min(end, first_word_end)
            while lengths[first_piece_end - 1] < first_piece_end:
                first_piece_end -= lengths[first_piece_end - 1]
            if first_piece_end >= low:
                entry_state = (low, first_piece_end - low) if low else _START_STATE
                n_tokens = counts[end - 1] - (counts[first_piece_end - 1] if low else 0)
                matrices[row].append(
                    [*entry_state, high - last_piece_start, end - high, -n_tokens]
                )
    return chunks.select(["row", "number"]).append_column(
        "matrix", pa.array(matrices, _MATRIX_TYPE)
    )


def _entry_starts(model: PieceModel, text: str, low: int) -> list[int]:
    """Return the possible start offsets of a piece covering the last character before ``low``."""
    return [
        start
        for start in range(low - 1)
        if any(text[start:end] in model.ids for end in range(low, start + low + 1))
    ] + [max(low - 1, 0)]


def _backtrack_tokens(
    content: bytes, whole: bool, rows: pa.RecordBatch
) -> pa.RecordBatch:
    texts = with_leading_space(rows["text"]) if whole else rows["text"]
    ids = load_model(content).table(texts).ids()
    round_trip = pc.equal(_decode_token_ids(content, ids, from_start=False), texts)
    encoded = rows.drop_columns("text").append_column("token_ids", ids)
    return encoded.append_column("round_trip", round_trip)


@lru_cache(maxsize=2)
def _token_surface_bytes(content: bytes) -> pa.Array:
    """Return the surface bytes of all tokens, followed by their start-of-text variants."""
    model = load_model(content)
    overrides = {
        int(token_id): bytes([byte]) for byte, token_id in enumerate(model.byte_ids)
    }
    overrides[model.unknown] = " ⁇ ".encode()
    return pa.array(
        [
            overrides.get(token_id, text.removeprefix(prefix).encode())
            for prefix in ("", " ")
            for token_id, text in enumerate(model.texts)
        ]
    )


def _decode_token_ids(
    content: bytes, rows: pa.Array, from_start: bool = True
) -> pa.Array:
    """Decode lists of token ids, stripping the model's added leading space if ``from_start``."""
    model = load_model(content)
    surfaces = _token_surface_bytes(content)
    vocab_size = len(model.texts)
    ids = rows.flatten().fill_null(model.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < vocab_size), ids, model.unknown)
    has_text = (pc.binary_length(surfaces).to_numpy() > 0)[ids]
    ids = ids[has_text]
    offsets = lengths_to_offsets(has_text)[
        lengths_to_offsets(rows.value_lengths().to_numpy())
    ]
    if from_start:
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
    raw_bytes = pc.binary_join(to_list_array(offsets, surfaces.take(ids)), b"")
    try:
        return raw_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in raw_bytes.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])
