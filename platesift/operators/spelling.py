"""Find obfuscated spellings of listed words through chains of single-character edits.

Two words are at edit distance one if and only if they share a *template*, a word with one optional
wildcard character: ``gr?nx`` matches ``gronx``, ``gr0nx`` and ``grnx``. A breadth-first search over
words and templates keeps only the best root per template, which avoids pairwise word comparisons.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platesift.functions.text import WORD_PATTERN, digest, extract_words
from platesift.operators import joins
from platesift.operators.masking import mask_text
from platesift.operators.versions import latest_version
from platesift.runtime import checkpoint

_MAX_LITERAL_TEMPLATE_LENGTH = 32
_LEVELS_PER_PLAN = 32


def find_spelling_chains(
    history: DataFrame, words: DataFrame, min_length: int = 5
) -> DataFrame:
    """Find words in the masked current reviews reachable from a listed word by single edits.

    ``hops`` is the shortest path length and ``root_word`` is the first listed word, in code point
    order, at that distance. Words and entries shorter than ``min_length`` are excluded, since
    nearly all short words are connected.
    """
    word = F.col("word")
    meets_min_length = F.length(word) >= min_length
    vocabulary = (
        mask_text(latest_version(history), words)
        .select(F.explode(F.array_distinct(extract_words(F.col("text")))).alias("word"))
        .withColumn("is_root", F.lit(False))
    )
    roots = words.filter(word.rlike(rf"\A{WORD_PATTERN}\z")).select(
        F.lower(word).alias("word"), F.lit(True).alias("is_root")
    )
    nodes = checkpoint(
        vocabulary.union(roots)
        .filter(meets_min_length)
        .groupBy("word")
        .agg(F.bool_or("is_root").alias("is_root"), F.count("*").alias("review_count"))
    )
    start_nodes = nodes.filter("is_root").selectExpr(
        "word", "word AS root_word", "0 AS hops", "review_count"
    )
    return _breadth_first_search(start_nodes, _build_edges(nodes)).filter("hops > 0")


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Build edges from each non-root word to the templates it shares with another word."""
    edges = _filter_reachable_lengths(nodes).withColumn(
        "template", _generate_edit_templates(F.col("word"))
    )
    shared_templates = edges.groupBy("template").count().filter("count > 1")
    return checkpoint(
        edges.filter("NOT is_root").join(shared_templates, "template", "left_semi")
    )


def _filter_reachable_lengths(nodes: DataFrame) -> DataFrame:
    """Drop words that no root can reach because an intermediate word length is missing.

    A word's templates take space quadratic in its length, so this prunes very long outliers early.
    """
    nodes = nodes.withColumn("length", F.length("word"))
    contiguous_range_id = F.col("length") - F.row_number().over(
        Window.orderBy("length")
    )
    lengths = (
        nodes.groupBy("length")
        .agg(F.bool_or("is_root").alias("has_root"))
        .withColumn("range", contiguous_range_id)
        .withColumn("has_root", F.bool_or("has_root").over(Window.partitionBy("range")))
        .filter("has_root")
    )
    return nodes.join(joins.broadcast_if_small(lengths), "length", "left_semi").drop(
        "length"
    )


def _generate_edit_templates(word: Column) -> Column:
    """Explode a word into templates, one with a wildcard at each character or insertion point."""
    length = F.length(word)

    def build_template(position: Column) -> Column:
        prefix_length = F.shiftright(position, 1)
        suffix_start = F.shiftright(position + 1, 1) + 1
        template = F.concat(
            F.left(word, prefix_length), F.lit("?"), F.substr(word, suffix_start)
        )
        is_long = F.length(template) > _MAX_LITERAL_TEMPLATE_LENGTH
        return F.when(is_long, digest(template)).otherwise(template.cast("binary"))

    return F.explode(F.transform(F.sequence(F.lit(0), length * 2), build_template))


def _breadth_first_search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return all reachable words, expanding one level at a time until the frontier is empty."""
    levels = [start_nodes]
    previous_frontier = start_nodes.limit(0)
    frontier = start_nodes
    for hops in count(1):
        (template_count,) = frontier.agg(F.sum(F.length("word") * 2 + 1)).first()
        if template_count is None:
            break
        root_by_template = (
            frontier.select(
                "root_word", _generate_edit_templates(F.col("word")).alias("template")
            )
            .groupBy("template")
            .agg(F.min("root_word").alias("root_word"))
        )
        if template_count <= joins.BROADCAST_ROWS:
            root_by_template = F.broadcast(root_by_template)
        # Visited neighbours can only be in the current or previous frontier, so anti-join on those.
        next_frontier = checkpoint(
            edges.join(root_by_template, "template")
            .groupBy("word", "review_count")
            .agg(F.min("root_word").alias("root_word"))
            .join(frontier.union(previous_frontier).select("word"), "word", "left_anti")
            .select("word", "root_word", F.lit(hops).alias("hops"), "review_count")
        )
        previous_frontier = frontier
        frontier = next_frontier
        levels.append(next_frontier)
        if len(levels) == _LEVELS_PER_PLAN:
            levels = [checkpoint(reduce(DataFrame.union, levels))]
    return reduce(DataFrame.union, levels)
