"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

A host's pages are merged into one tree whose nodes are element paths. A node's importance is how
much it varies across pages in presentation (its sequence of children) and content (its own text
blocks). Subtrees with low combined importance are pruned as boilerplate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from platesift.llm.arrays import to_list_array, lengths_to_offsets
from platesift.llm.cluster import (
    is_broadcastable,
    skew_safe_join,
    map_texts,
    stored,
    sanitize_text,
)
from platesift.llm.html_priors import PROSE_TAGS, compute_markup_priors
from platesift.llm.html_tree import Element, Page, parse_page

# Fraction of a subtree's importance that comes from its contents when its root has a single style.
ATTENUATION = 0.9

_PAGE_KEY = ["id_hash", "page_hash"]


@dataclass(frozen=True)
class PruningConfig:
    """Prune subtrees with importance below ``threshold``. Nodes on fewer than ``min_pages``
    distinct pages get maximum diversity. Disable ``use_markup`` to use only the style tree.
    """

    threshold: float = 0.5
    min_pages: int = 3
    use_markup: bool = True


class _NodeDiversity(NamedTuple):
    presentation: float = 1.0
    content: float = 1.0
    styles: int = 0


def build_site_style_tree(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return ``pages`` and ``styles`` counts and two importance scores per node of each host.

    ``presentation`` is the entropy of the node's styles. ``content`` is 1 minus the mean entropy
    of its distinct text blocks across pages. Both use the page count as the logarithm base.
    """
    return _aggregate_node_stats(
        _extract_node_features(
            _with_page_keys(pages, url_column, url_column, html_column)
        )
    )


def extract_main_text(
    pages: DataFrame,
    pruning: PruningConfig = PruningConfig(),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the id, URL and main ``text`` (one block per line) for each input row.

    Character references are decoded and whitespace within a block is collapsed. A small style tree
    is broadcast. Otherwise each page is joined to only its own nodes, regardless of host size.

    Null or empty HTML gives empty text. A page whose URL has no host is treated as its own site.
    Pages with identical blocks count once in the tree, so duplicate rows don't affect it. Null ids
    pass through. Other columns are ignored, and empty input gives an empty result.
    """
    keyed_df = _with_page_keys(pages, id_column, url_column, html_column)
    features_df = stored(_extract_node_features(keyed_df))
    tree_df = stored(
        _aggregate_node_stats(features_df)
        .filter(F.col("pages") >= max(pruning.min_pages, 2))
        .drop("pages")
    )
    if is_broadcastable(tree_df):
        whole_tree = pages.sparkSession.sparkContext.broadcast(
            _diversity_by_node(tree_df.toArrow().columns)
        )
        input_df = keyed_df.drop(*_PAGE_KEY)
    else:
        nodes_df = features_df.select(
            *_PAGE_KEY, F.explode("styles.node").alias("node")
        )
        by_page = skew_safe_join(nodes_df, tree_df, ["node"], "inner").groupBy(
            _PAGE_KEY
        )
        subtrees_df = by_page.agg(
            F.collect_set(F.struct(tree_df.columns)).alias("branch")
        )
        whole_tree = None
        input_df = keyed_df.join(subtrees_df, _PAGE_KEY, "left").drop(*_PAGE_KEY)
    schema = f"id {dict(keyed_df.dtypes)['id']}, url string, text string"
    texts_df = map_texts(
        input_df, partial(_extract_text_batch, pruning, whole_tree), schema
    )
    return texts_df.toDF(id_column, url_column, "text")


def _with_page_keys(
    pages: DataFrame, id_column: str, url_column: str, html_column: str
) -> DataFrame:
    url = F.col(url_column).cast("string")
    html = F.col(html_column)
    host = F.regexp_extract(
        F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    site = F.coalesce(F.nullif(host, F.lit("")), F.xxhash64(html).cast("string"))
    return pages.select(
        F.col(id_column).alias("id"),
        url.alias("url"),
        site.alias("site"),
        F.xxhash64(id_column).alias("id_hash"),
        F.xxhash64(site, html).alias("page_hash"),
        sanitize_text(html_column).alias("text"),
    )


def _extract_node_features(keyed_df: DataFrame) -> DataFrame:
    feature_type = "array<struct<node long, value long>>"
    schema = (
        f"id_hash long, page_hash long, styles {feature_type}, blocks {feature_type}"
    )
    return map_texts(
        keyed_df.select(*_PAGE_KEY, "site", "text"),
        _extract_node_features_batch,
        schema,
    )


def _extract_node_features_batch(pages: pa.RecordBatch) -> pa.RecordBatch:
    """Hash the style and distinct text blocks of every node on each page."""
    styles, blocks = [], []
    for site, html in zip(pages["site"].to_pylist(), pages["text"].to_pylist()):
        page = parse_page(html, site)
        children: dict[int, list[int]] = {}
        for element in page.elements:
            children.setdefault(element.node, []).extend(
                child.node for child in element.children
            )
        styles.append(
            [
                (node, hash(tuple(child_nodes)) % 2**64)
                for node, child_nodes in children.items()
            ]
        )
        block_hashes = {
            (el.node, xxh3_64_intdigest(text.encode())) for el, text in page.blocks
        }
        blocks.append(sorted(block_hashes))

    def to_feature_array(rows: list) -> pa.Array:
        pairs = np.array([pair for row in rows for pair in row], np.uint64).reshape(
            -1, 2
        )
        structs = pa.StructArray.from_arrays(
            list(pairs.view(np.int64).T), ["node", "value"]
        )
        return to_list_array(lengths_to_offsets([len(row) for row in rows]), structs)

    columns = [
        *pages.select(_PAGE_KEY).columns,
        to_feature_array(styles),
        to_feature_array(blocks),
    ]
    return pa.record_batch(columns, [*_PAGE_KEY, "styles", "blocks"])


def _aggregate_node_stats(features_df: DataFrame) -> DataFrame:
    """Compute per-node statistics, shuffling only partial counts to avoid skew from large hosts."""
    features_by_kind = F.explode(
        F.create_map(F.lit(True), "styles", F.lit(False), "blocks")
    )
    counts_df = (
        features_df.drop(*_PAGE_KEY)
        .distinct()
        .select(features_by_kind.alias("is_style", "seen"))
        .select("is_style", F.inline("seen"))
        .groupBy("node", "is_style", "value")
        .count()
    )
    is_style = F.col("is_style")
    count = F.col("count")
    pages = F.col("pages")
    stats_df = counts_df.groupBy("node").agg(
        F.sum(F.when(is_style, count)).alias("pages"),
        F.count_if(is_style).alias("styles"),
        F.sum(F.when(is_style, count * F.ln(count))).alias("style_logs"),
        F.avg(F.when(~is_style, F.ln(count))).alias("block_log"),
    )
    mean_log_counts = {
        "presentation": F.col("style_logs") / pages,
        "content": F.col("block_log"),
    }
    importances = (
        F.coalesce(1 - F.try_divide(value, F.ln(pages)), F.lit(1.0)).alias(name)
        for name, value in mean_log_counts.items()
    )
    return stats_df.select("node", "pages", *importances, "styles")


def _diversity_by_node(columns: Sequence[pa.Array]) -> dict[int, _NodeDiversity]:
    nodes, *metrics = (column.to_pylist() for column in columns)
    return {
        node % 2**64: _NodeDiversity(*values) for node, *values in zip(nodes, *metrics)
    }


def _extract_text_batch(
    pruning: PruningConfig, whole_tree: Broadcast | None, pages: pa.RecordBatch
) -> pa.RecordBatch:
    def get_style_tree(row: int) -> dict[int, _NodeDiversity]:
        if whole_tree:
            return whole_tree.value
        return _diversity_by_node(pages["branch"][row : row + 1].flatten().flatten())

    texts = []
    for row, (site, html) in enumerate(
        zip(pages["site"].to_pylist(), pages["text"].to_pylist())
    ):
        page = parse_page(html, site)
        content_elements = _select_content_elements(page, get_style_tree(row), pruning)
        texts.append(
            "\n".join(text for el, text in page.blocks if el in content_elements)
        )
    return pages.select(["id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _select_content_elements(
    page: Page, tree: dict[int, _NodeDiversity], pruning: PruningConfig
) -> set[Element]:
    """Return the elements whose own text is part of the main content.

    A subtree's importance combines its presentation score with the importance of its contents,
    weighted by text length. More styles give presentation more weight. An element's own text is
    scored as a leaf. A low-diversity block, such as a recurring subheading, is still kept if it is
    plain prose in an important subtree.
    """
    known_elements = (el for el in page.elements if el.node in tree)
    is_diverse = {
        el: tree[el.node].content >= pruning.threshold for el in known_elements
    }
    priors = compute_markup_priors(page, is_diverse) if pruning.use_markup else {}
    chars = {element: element.own_chars for element in page.elements}
    weighted_sums = dict.fromkeys(page.elements, 0.0)
    leaf_scores, subtree_scores = {}, {}
    for element in reversed(page.elements):
        if chars[element]:
            diversity = tree.get(element.node, _NodeDiversity())
            leaf_scores[element] = diversity.content * priors.get(element, 1.0)
            content_score = (
                weighted_sums[element] + diversity.content * element.own_chars
            ) / chars[element]
            attenuation = ATTENUATION**diversity.styles if element.children else 1.0
            importance = (
                1 - attenuation
            ) * diversity.presentation + attenuation * content_score
            subtree_scores[element] = importance * priors.get(element, 1.0)
            if element.parent:
                chars[element.parent] += chars[element]
                weighted_sums[element.parent] += importance * chars[element]

    def is_content(element: Element) -> bool:
        if leaf_scores[element] >= pruning.threshold:
            return True
        is_plain_prose = element.tag in PROSE_TAGS and not element.names
        if not is_plain_prose or priors.get(element, 1.0) < 1:
            return False
        parent = element.parent
        in_article = pruning.use_markup and parent.tag == "article"
        return in_article or (
            parent.parent is not None and subtree_scores[parent] >= pruning.threshold
        )

    return set(filter(is_content, leaf_scores))
