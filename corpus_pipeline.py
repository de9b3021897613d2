"""Pipeline that turns raw documents into token ids for language model training.

Each stage takes the output of the previous stage and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

Null and empty texts are never flagged or treated as near-duplicates, so they pass every stage and
produce no tokens. The same applies to rows with a null id, unless their text is toxic or
contaminated. Duplicate rows are reduced to one. Texts are never truncated, extra columns are passed
through, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.llm.cluster import stored
from platesift.llm.decontamination import drop_contaminated
from platesift.llm.jobs import load_benchmark_items, read_table, train_toxicity_model
from platesift.llm.minhash_dedup import MinHash, drop_near_duplicates
from platesift.llm.piece_coding import encode
from platesift.llm.secret_scans import redact_secrets
from platesift.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose clauses are scored as toxic by the grammar-based model."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping each group's lowest id."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, load_benchmark_items(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` to match. No documents are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and SentencePiece ``token_ids`` for each document."""
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encode(docs).select("doc_id", n_tokens, "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", remove_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
