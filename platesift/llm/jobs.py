"""Jobs that run each operator on a full table from a directory of ``<name>.parquet`` tables.

The tables are ``documents`` (doc_id, text, n_chars, ...), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platesift.llm import chat_formatting, piece_coding, toxicity
from platesift.llm.cluster import skew_safe_join, stored, sanitize_text
from platesift.llm.decontamination import find_leaks, split_items
from platesift.llm.embedding_dedup import StableHash, find_near_duplicate_vectors
from platesift.llm.html_extraction import extract_main_text
from platesift.llm.minhash_dedup import MinHash, find_near_duplicate_clusters
from platesift.llm.secret_scans import BASE_RULES, find_secrets
from platesift.llm.substring_dedup import remove_repeated_passages
from platesift.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def load_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Load the benchmark items and split each into a question and an answer."""
    return split_items(read_table(spark, tables, "benchmark").select("item_id", "text"))


def train_toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out third."""
    train_labels = read_table(spark, tables, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, tables, "documents"), train_labels)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count, ids and maximum overlap."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return find_leaks(documents, load_benchmark_items(spark, tables)).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(read_table(spark, tables, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_clusters(
        read_table(spark, tables, "documents"), MinHash(threshold=0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster same-label vectors at cosine similarity >= 0.98 and count each vector's matches."""
    embeddings = read_table(spark, tables, "embeddings")
    return find_near_duplicate_vectors(
        embeddings, StableHash(threshold=0.98), label_column="label"
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 50+ words seen in earlier documents; return word counts and a digest."""
    cleaned = remove_repeated_passages(
        read_table(spark, tables, "documents"), min_words=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, tables, "documents")
    return toxicity.score_toxicity(
        documents, train_toxicity_model(spark, tables)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document counts and a digest of base-rule matches, plus all rules' match spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return find_secrets(
        read_table(spark, tables, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token ids, token count and whether decoding reproduces its text."""
    encoded = piece_coding.encode(read_table(spark, tables, "documents"))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trip")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document byte and token counts, a context overflow flag and how much text fits."""
    token_counts = count_tokens(
        read_table(spark, tables, "documents"), budgets=[CONTEXT_TOKENS]
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        F.col("fit_chars")[0].alias("fit_chars"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the output.

    Each digest covers a full conversation, so the few multipart ones are reassembled first.
    """
    parts = chat_formatting.format_conversations(turns).withColumn(
        "key", F.struct("conv_id")
    )
    multipart_counts = (
        parts.groupBy("key").agg(F.count("*").alias("parts")).filter("parts > 1")
    )
    turn_lines = F.transform(
        chat_formatting.parse_turns(F.col("text")),
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    parsed = skew_safe_join(parts, stored(multipart_counts), ["key"]).select(
        "conv_id",
        "part",
        "parts",
        turn_lines.alias("turns"),
        chat_formatting.extract_trained_texts(F.col("text"), F.col("loss_spans")).alias(
            "trained"
        ),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "turns", "trained")))
    reassembled = (
        parsed.filter("parts IS NOT NULL")
        .groupBy("conv_id")
        .agg(
            F.flatten(sorted_parts["turns"]).alias("turns"),
            F.flatten(sorted_parts["trained"]).alias("trained"),
            F.sum("formatted_chars").alias("formatted_chars"),
        )
    )
    conversations = (
        parsed.filter("parts IS NULL").select(reassembled.columns).union(reassembled)
    )
    loss_text = F.array_join("trained", "")
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _is_held_out() -> Column:
    """Flag a deterministic third of the ids as a holdout set for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
