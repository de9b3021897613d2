"""Pairwise comparison within groups of any size, in bounded tasks and without materializing pairs.

A member is a ``(group, node, weight)`` row. Each group is hash-partitioned into blocks with a total
weight of about 1. A tile is one or two blocks processed together in a task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platesift.llm.arrays import ranges, run_offsets
from platesift.llm.cluster import skew_safe_join, map_groups, with_join_hint, stored
from platesift.llm.components import connected_components, merge_labels
from platesift.llm.sieve import sparse_join

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_test: Callable[[pa.Array], PairPredicate],
) -> DataFrame:
    """Return ``(node, component)`` rows, connecting members of a group that satisfy a predicate.

    ``make_test`` takes the ``payload`` values of a batch of nodes and returns a predicate over
    pairs of indices into that batch, sorted by left index. A pair is skipped only if it is already
    connected. Adjacent blocks are compared first, which connects a large group of near-duplicates
    in linear time; only the remaining members are then compared with all other blocks.
    """

    def find_edges(seats: DataFrame) -> DataFrame:
        tile_payloads = sparse_join(
            payloads, stored(seats.select("tile", "node", "clique")), "node"
        )
        return map_groups(
            tile_payloads,
            "tile",
            partial(_find_spanning_edges, make_test),
            "node long, other long",
        )

    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(F.sum("weight")).alias("blocks")
    )
    groups = stored(group_stats.filter("size > 1").drop("size"))
    candidates = skew_safe_join(members, groups, ["group"], "inner")
    num_blocks = F.col("blocks")
    ring_positions = F.array(
        _assign_block(num_blocks), F.pmod(_assign_block(num_blocks) + 1, num_blocks)
    )
    tile_index = F.explode(
        F.when(num_blocks > 2, ring_positions).otherwise(F.array(F.lit(0)))
    )
    ring_tiles = candidates.withColumn("place", tile_index).withColumns(
        {"tile": F.xxhash64("group", "place"), "clique": F.col("node")}
    )
    components = connected_components(find_edges(ring_tiles))

    needs_second_pass = num_blocks > 3
    if groups.filter(needs_second_pass).isEmpty():
        return components
    large_group_members = candidates.filter(needs_second_pass).join(
        with_join_hint(components), "node", "left"
    )
    labelled = large_group_members.selectExpr(
        "group", "node", "weight", "coalesce(component, node) AS clique"
    )
    extra_edges = find_edges(pair_tiles(stored(labelled)))
    return connected_components(
        extra_edges.union(components.select("node", "component"))
    )


def pair_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles so each cross-``clique`` pair in a group is compared exactly once.

    Adds ``tile`` and ``side``. Side 0 is compared with itself, and side 1 with side 2. The blocks
    of a large group's highest-weight clique are never compared with each other.
    """
    clique_weights = members.groupBy("group", "clique").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = clique_weights.groupBy("group").agg(
        F.count("*").alias("cliques"),
        F.sum("weight").alias("total"),
        F.max("weight").alias("heaviest"),
        F.max_by("clique", "weight").alias("core"),
    )
    is_large = F.col("total") > 1
    groups = group_stats.filter("cliques > 1").select(
        "group",
        F.when(is_large, F.col("core")).alias("core"),
        F.when(is_large, F.ceil("heaviest")).otherwise(0).alias("core_blocks"),
        F.greatest(F.ceil(F.col("total") - F.col("heaviest")), F.lit(1)).alias(
            "rest_blocks"
        ),
    )
    in_core = F.col("clique").eqNullSafe(F.col("core"))
    core_blocks, rest_blocks, block, other_block = map(
        F.col, ("core_blocks", "rest_blocks", "own", "other")
    )
    max_other_block = (
        F.when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks) - 1
    )
    return (
        skew_safe_join(members, stored(groups), ["group"], "inner")
        .withColumn(
            "own",
            F.when(in_core, rest_blocks + _assign_block(core_blocks)).otherwise(
                _assign_block(rest_blocks)
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), max_other_block)))
        .select(
            *members.columns,
            F.xxhash64(
                "group", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            F.when(block == other_block, 0)
            .when(block < other_block, 1)
            .otherwise(2)
            .alias("side"),
        )
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), num_blocks)


def _find_spanning_edges(
    make_test: Callable[[pa.Array], PairPredicate], seats: pa.RecordBatch
) -> pa.RecordBatch:
    """Return edges spanning each tile's components. All tiles advance one pivot per iteration."""
    predicate = make_test(seats["payload"])
    cliques, clique_indices = np.unique(seats["clique"].to_numpy(), return_inverse=True)
    labels = np.arange(len(cliques))
    tile_offsets = run_offsets(seats["tile"].to_numpy())
    pivots, ends = tile_offsets[:-1], tile_offsets[1:]
    while len(pivots):
        pair_counts = ends - pivots - 1
        left = np.repeat(pivots, pair_counts)
        right = ranges(pivots + 1, pair_counts)
        is_disconnected = labels[clique_indices[left]] != labels[clique_indices[right]]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_match = predicate(left, right)
        merge_labels(
            labels, clique_indices[left[is_match]], clique_indices[right[is_match]]
        )
        is_active = np.zeros(len(pivots), bool)
        is_active[np.searchsorted(pivots, left[~is_match])] = True
        pivots = pivots[is_active] + 1
        ends = ends[is_active]
    is_relabelled = labels != np.arange(len(labels))
    return pa.record_batch(
        {"node": cliques[is_relabelled], "other": cliques[labels[is_relabelled]]}
    )
