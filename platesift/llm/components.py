"""Connected components by iterative edge contraction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.llm.cluster import skew_safe_join, configure_python_workers, stored

LINKS_PER_TASK = 1_000_000

_COMPONENT_SCHEMA = "node long, component long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized ``(node, component)`` table for the nodes in ``(node, other)`` edges.

    A component's ID is its smallest node. Each task contracts a bounded partition of the edges to
    local roots, and nodes that appear in several partitions connect their roots in the next pass.
    Each edge is partitioned by one endpoint, chosen anew in each pass, so even a long chain shrinks
    by a constant factor. Range partitioning splits a high-degree node's edges across tasks.
    """
    configure_python_workers(edges.sparkSession)
    levels: list[DataFrame] = []
    edges = stored(edges.select("node", "other").distinct())
    while (num_partitions := math.ceil(edges.count() / LINKS_PER_TASK)) > 1:
        endpoint_hash = F.least(
            *(F.xxhash64(name, F.lit(len(levels))) for name in edges.columns)
        )
        local_components = edges.repartitionByRange(
            num_partitions, endpoint_hash, *edges.columns
        ).mapInArrow(_contract_edges, _COMPONENT_SCHEMA)
        node_roots = stored(
            local_components.groupBy("node").agg(
                F.collect_set("component").alias("roots")
            )
        )
        levels.append(node_roots.select("node", F.array_min("roots").alias("root")))
        root_edges = node_roots.select(
            F.explode("roots").alias("node"), F.array_min("roots").alias("other")
        )
        edges = stored(root_edges.filter("node != other").distinct())

    components = stored(
        edges.coalesce(1).mapInArrow(_contract_edges, _COMPONENT_SCHEMA)
    )
    for level in reversed(levels):
        joined = skew_safe_join(
            level, components.withColumnRenamed("node", "root"), ["root"]
        )
        components = stored(
            joined.selectExpr("node", "coalesce(component, root) AS component")
        )
    return components


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place. ``labels`` maps each index to the smallest in its component."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = np.arange(len(nodes))
        merge_labels(labels, *indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
