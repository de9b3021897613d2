"""Detect benchmark contamination in documents with BM25 retrieval and n-gram overlap checks."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from platesift.llm.arrays import to_list_array, ranges, window_hashes
from platesift.llm.bm25 import ItemIndex, build_item_postings
from platesift.llm.cluster import make_text_udf, with_join_hint, stored, sanitize_text
from platesift.llm.words import tokenize_alphanumeric

# An index of this many words takes about 60 MB. Larger benchmarks are searched one shard at a time.
WORDS_PER_SHARD = 1_000_000
MIN_STRIDE = 64

_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "score": pa.float64(),
    "overlap": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
    "passage_start": pa.int64(),
}
_LEAKS_ARROW_TYPE = pa.list_(pa.struct(_LEAK_FIELDS))
_LEAKS_SCHEMA = from_arrow_type(_LEAKS_ARROW_TYPE).simpleString()


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for matching a passage to a benchmark item.

    The passage's BM25 score, normalized by the item's score against itself, must reach
    ``min_score``. N-grams of ``run_words`` words shared with the passage must then cover at least
    ``min_overlap`` of the item's words and ``min_answer_overlap`` of the answer's. Items shorter
    than one n-gram never match, since a match would be indistinguishable from chance.
    """

    min_score: float = 0.4
    min_overlap: float = 0.5
    min_answer_overlap: float = 0.0
    run_words: int = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.min_score <= 1 and 0 < self.min_overlap <= 1 and self.run_words > 0
        ):
            raise ValueError(
                "min_score and min_overlap must be in (0, 1], and run_words positive"
            )


def split_items(benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """Split each benchmark item's text into new ``question`` and ``answer`` columns.

    Splits after the last "Answer:", falling back to the last question mark. A plain passage is
    treated as a completion task whose answer is its last sentence. A single sentence has no answer.
    """
    text = F.rtrim(sanitize_text(text_column))
    patterns = (
        r"(?is)\A.*\banswer\s*:",
        r"(?s)\A.*\?(?=\s+\S)",
        r"(?s)\A.*[.!](?=\s+\S)",
    )
    candidates = (
        F.nullif(F.regexp_extract(text, pattern, 0), F.lit("")) for pattern in patterns
    )
    question = F.coalesce(*candidates, text)
    return benchmark.withColumns(
        {"question": question, "answer": F.substr(text, F.length(question) + 1)}
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column listing the items ``(item_id, question, answer)`` in each document.

    Each entry has the ``item_id`` and the best passage's ``score``, ``overlap``,
    ``question_overlap`` and ``answer_overlap`` (null for an empty part), and starting word offset.
    Case and punctuation are ignored. Passages cover the whole text and overlap by at least the
    longest item's length, so no item is missed at a boundary. If the benchmark fits in one shard,
    it is searched during the document scan, without a shuffle.

    Null texts, questions and answers are treated as empty. Items are deduplicated, and a null item
    id is reported as null. Matching depends only on a document's text, not its id. Other columns
    pass through, and an existing ``leaks`` column is replaced. With no items, ``leaks`` is empty.
    """
    search_df, leaks = _prepare_leak_search(
        documents, items, rule, id_column, text_column
    )
    passthrough_columns = [
        f"`{name}`" for name in documents.columns if name.lower() != "leaks"
    ]
    return search_df.select(*passthrough_columns, F.sort_array(leaks).alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving the input schema."""
    search_df, leaks = _prepare_leak_search(
        documents, items, rule, id_column, text_column
    )
    return search_df.where(F.size(leaks) == 0).select(
        [f"`{name}`" for name in documents.columns]
    )


def _prepare_leak_search(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, Column]:
    """Return the documents, possibly with temporary columns, and an expression for their leaks.

    The expression searches the first shard. A task holds only one shard at a time, so each
    additional shard needs a separate pass, whose matches are joined back to the documents.
    """
    spark = documents.sparkSession
    text = sanitize_text(text_column)

    def search(shard: Broadcast[_Shard]) -> Column:
        return make_text_udf(spark, partial(_search_shard, shard), _LEAKS_SCHEMA)(text)

    shards = map(spark.sparkContext.broadcast, _build_shards(items, rule))
    if (first_shard := next(shards, None)) is None:
        return documents, F.array().cast(_LEAKS_SCHEMA)

    # Include the id in the join key so that duplicate texts don't cause skew.
    join_key = F.struct(
        F.xxhash64(id_column).alias("id"), F.xxhash64(text_column).alias("text")
    )
    hit_dfs = []
    for shard in shards:
        hits_df = documents.select(
            join_key.alias("key"), F.explode(search(shard)).alias("leak")
        )
        hit_dfs.append(stored(hits_df))
        shard.destroy()
    if not hit_dfs:
        return documents, search(first_shard)
    key_column, leaks_column = (
        f"{name}_{uuid.uuid4().hex}" for name in ("key", "leaks")
    )
    leaks_df = (
        reduce(DataFrame.union, hit_dfs).groupBy("key").agg(F.collect_set("leak"))
    )
    leaks_df = with_join_hint(stored(leaks_df.toDF(key_column, leaks_column)))
    joined_df = documents.join(leaks_df, join_key == F.col(key_column), "left")
    return joined_df, F.concat(search(first_shard), F.coalesce(leaks_column, F.array()))


def _build_shards(items: DataFrame, rule: LeakRule) -> Iterator[_Shard]:
    """Yield index shards of bounded size, with term weights computed across all items."""
    hash_words = make_text_udf(items.sparkSession, _word_hashes, "array<long>")
    parts = [
        hash_words(sanitize_text(name)).alias(name) for name in ("question", "answer")
    ]
    items_df = stored(
        items.select(F.col("item_id").cast("long"), *parts)
        .distinct()
        .withColumn("item", F.monotonically_increasing_id())
    )
    items_df = items_df.withColumn("words", F.concat("question", "answer"))
    items_df = items_df.where(F.array_size("words") >= rule.run_words)
    num_shards = math.ceil(
        (items_df.select(F.sum(F.size("words"))).first()[0] or 0) / WORDS_PER_SHARD
    )
    indexed_df = stored(
        items_df.join(build_item_postings(items_df), "item").drop("words")
    )
    for shard in range(num_shards):
        table = indexed_df.where(
            F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard
        ).toArrow()
        if table.num_rows:
            yield _Shard(table, rule)


class _Shard:
    """A subset of the benchmark items and its BM25 index."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._parts = [items[name].combine_chunks() for name in ("question", "answer")]
        self._index = ItemIndex(items["postings"].combine_chunks(), rule.min_score)
        max_item_length = sum(
            part.value_lengths().to_numpy() for part in self._parts
        ).max()
        self._stride = max(int(max_item_length), MIN_STRIDE)

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], dict]:
        """Return the best passage match for each (text, item) pair that satisfies the rule."""
        words = tokenize_alphanumeric(texts)
        stride = self._stride
        rule = self._rule
        passage_counts = np.maximum(-(-words.counts // stride) - 1, words.counts > 0)
        rows = np.repeat(np.arange(len(texts)), passage_counts)
        offsets = ranges(np.zeros_like(passage_counts), passage_counts) * stride
        starts = words.offsets[rows] + offsets
        lengths = np.minimum(words.counts[rows] - offsets, 2 * stride)

        best_matches: dict[tuple[int, int], dict] = {}
        for query, item, score in self._index.search(words.hashes, starts, lengths):
            passage = words.hashes[starts[query] : starts[query] + lengths[query]]
            parts = [
                part[item].values.to_numpy().view(np.uint64) for part in self._parts
            ]
            shared_counts = [
                _count_shared_words(part, passage, rule.run_words) for part in parts
            ]
            overlap = sum(shared_counts) / sum(map(len, parts))
            question_overlap, answer_overlap = (
                n / len(part) if len(part) else None
                for n, part in zip(shared_counts, parts)
            )
            key = int(rows[query]), item
            if (
                overlap >= rule.min_overlap
                and (
                    answer_overlap is None or answer_overlap >= rule.min_answer_overlap
                )
                and (key not in best_matches or overlap > best_matches[key]["overlap"])
            ):
                values = (
                    self._ids[item],
                    min(score, 1.0),
                    overlap,
                    question_overlap,
                    answer_overlap,
                    offsets[query],
                )
                best_matches[key] = dict(zip(_LEAK_FIELDS, values))
        return best_matches


def _count_shared_words(part: np.ndarray, passage: np.ndarray, ngram_size: int) -> int:
    """Count words of ``part`` in n-grams shared with ``passage``. A short part is one n-gram."""
    n = min(ngram_size, len(part))
    passage_ngrams = set(window_hashes(passage, n).tolist())
    starts = (
        i
        for i, ngram in enumerate(window_hashes(part, n).tolist())
        if ngram in passage_ngrams
    )
    return len({position for start in starts for position in range(start, start + n)})


def _word_hashes(texts: pa.Array) -> pa.Array:
    words = tokenize_alphanumeric(texts)
    return to_list_array(words.offsets, words.hashes.view(np.int64))


def _search_shard(shard: Broadcast[_Shard], texts: pa.Array) -> pa.Array:
    leaks: list[list[dict]] = [[] for _ in range(len(texts))]
    for (row, _), leak in shard.value.leaks(texts).items():
        leaks[row].append(leak)
    return pa.array(leaks, _LEAKS_ARROW_TYPE)
