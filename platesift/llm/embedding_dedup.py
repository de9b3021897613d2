"""Find near-duplicate vectors by Euclidean p-stable LSH (Datar et al., 2004) and exact cosines."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platesift.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    run_offsets,
)
from platesift.llm.cluster import (
    skew_safe_join,
    map_groups,
    configure_python_workers,
    with_join_hint,
    stored,
)
from platesift.llm.collisions import (
    to_range_keys,
    required_range_count,
    find_shared_buckets,
)
from platesift.llm.components import connected_components, merge_labels
from platesift.llm.tiles import pair_tiles
from platesift.operators.versions import top_n_per_group

VECTORS_PER_BLOCK = 512

_FALSE_CANDIDATES_PER_VECTOR = 0.25
# Beyond this limit, verifying false candidates is cheaper than adding more hash tables.
_MAX_TABLES = 500
# Results are correct for any centroid, and a sample of this size works as well as the full mean.
_VECTORS_PER_CENTROID = 256
_DIGEST_COLUMNS = ["digest_low", "digest_high"]


@dataclass(frozen=True)
class StableHash:
    """The cosine similarity threshold for linking vectors, and the LSH parameters to find them.

    Each hash table quantizes ``projections`` Gaussian projections of the unit vector into cells
    whose width is ``cell_radii`` times the Euclidean distance at the threshold. The table count is
    chosen so that a pair exactly at the threshold is missed with probability ``miss_rate``, and
    closer pairs far less often. More projections give fewer false candidates but require more
    tables; :meth:`sized_for` tunes the number of projections to the dataset size.
    """

    threshold: float = 0.98
    projections: int = 14
    cell_radii: float = 8.0
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if self.projections < 1 or self.cell_radii <= 0:
            raise ValueError("projections and cell_radii must be positive")

    @property
    def tables(self) -> int:
        collision_prob = self._same_cell(self.threshold) ** self.projections
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def sized_for(self, vectors: int) -> StableHash:
        """Return a config with the same miss rate and few false candidates for this many vectors.

        This keeps the number of comparisons from growing quadratically with the dataset size.
        """
        hashing = self
        while hashing.tables < _MAX_TABLES:
            false_candidates = (
                vectors * hashing.tables * self._same_cell(0) ** hashing.projections
            )
            if false_candidates <= _FALSE_CANDIDATES_PER_VECTOR:
                break
            hashing = replace(hashing, projections=hashing.projections + 1)
        return hashing

    def _same_cell(self, cosine: float) -> float:
        """Return the per-projection collision probability of unit vectors with this cosine."""
        width = self.cell_radii * math.sqrt((1 - self.threshold) / (1 - cosine))
        split_prob = math.sqrt(2 / math.pi) / width * (1 - math.exp(-(width**2) / 2))
        return math.erf(width / math.sqrt(2)) - split_prob

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket hash for each unit vector in every table."""
        width = self.cell_radii * math.sqrt(2 - 2 * self.threshold)
        keys = np.tile(np.arange(self.tables, dtype=np.uint64), (len(unit_vectors), 1))
        for projection in range(self.projections):
            rng = np.random.default_rng([self.seed, projection])
            shifts = rng.random(self.tables)
            cells = unit_vectors @ (
                rng.standard_normal((unit_vectors.shape[1], self.tables)) / width
            )
            cells += shifts
            keys *= GOLDEN_GAMMA
            keys += np.floor(cells, out=cells).astype(np.int64).view(np.uint64)
        return mix64(keys)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    hashing: StableHash = StableHash(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Return the integer id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors are linked if they share a bucket, have the same dimension and label, and their
    double-precision cosine similarity meets the threshold. ``n_links`` counts the other rows linked
    directly. ``component_id`` is the connected component's smallest id, whose vector is ``kept``.

    Identical vectors are hashed once. Vectors within half the threshold angle of a centroid form a
    clique, whose links are counted without pairwise comparison. All other pairs in a bucket are
    compared in tiles, which recompute the bucket keys instead of receiving them in the shuffle.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a
    null or non-finite element. A row with a null id is kept, with a null ``component_id``.
    Duplicate rows link to each other; different vectors that share an id each have their own links.
    Other columns are ignored, and empty input gives an empty result.
    """
    configure_python_workers(embeddings.sparkSession)
    keyed_df = _with_digest(embeddings, id_column, vector_column, label_column)
    distinct_df = stored(
        keyed_df.filter("digest_low IS NOT NULL")
        .groupBy(*_DIGEST_COLUMNS, "scope", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    scope_counts_df = distinct_df.groupBy("scope").count()
    max_scope_size, num_vectors = scope_counts_df.select(
        F.max("count"), F.sum("count")
    ).first()
    hashing = hashing.sized_for(max_scope_size or 0)
    ranges = required_range_count((num_vectors or 0) * hashing.tables)
    vectors = distinct_df.select("node", "scope", "copies", "vector")
    collisions_df = stored(
        find_shared_buckets(vectors, partial(_keys, hashing, ranges))
    )
    cliques_df = _find_cliques(vectors, collisions_df, hashing.threshold)

    members_df = collisions_df.join(
        with_join_hint(cliques_df.drop("inside")), "node", "left"
    ).withColumns(
        {"clique": F.coalesce("clique", "node"), "weight": F.lit(1 / VECTORS_PER_BLOCK)}
    )
    tiled_df = vectors.join(
        with_join_hint(stored(pair_tiles(members_df).drop("weight"))), "node"
    )
    count_links = partial(_count_links, hashing, ranges)
    links_df = stored(
        map_groups(tiled_df, "tile", count_links, "node long, other long, links long")
    )

    components_df = connected_components(
        links_df.drop("links").union(cliques_df.drop("inside"))
    )
    by_component = components_df.join(distinct_df, "node").groupBy("component")
    min_ids_df = stored(by_component.agg(F.min("first_id").alias("least")))
    external_links_df = links_df.groupBy("node").agg(F.sum("links").alias("outside"))
    n_links = F.coalesce("inside", "copies") - 1 + F.zeroifnull("outside")
    linked_df = (
        distinct_df.join(cliques_df, "node", "left")
        .join(external_links_df, "node", "left")
        .join(skew_safe_join(components_df, min_ids_df, ["component"]), "node", "left")
        .select(
            *_DIGEST_COLUMNS,
            n_links.alias("n_links"),
            F.coalesce("least", "first_id").alias("least"),
        )
        .filter("n_links > 0")
    )
    component_id = F.coalesce("least", "id")
    return skew_safe_join(
        keyed_df.select("id", *_DIGEST_COLUMNS), stored(linked_df), _DIGEST_COLUMNS
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _with_digest(
    embeddings: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Add a 128-bit digest of the label and vector, or null for rows that cannot be linked."""
    df = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        (F.col(label_column) if label_column else F.lit(0)).alias("label"),
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("vector", lambda value: F.abs(value) < math.inf)
        & F.exists("vector", lambda value: value != 0)
    )
    digests = [
        F.when(is_valid, F.xxhash64(F.lit(n), "label", "vector")).alias(n)
        for n in _DIGEST_COLUMNS
    ]
    scope = F.xxhash64("label", F.array_size("vector"))
    return df.select("id", "vector", scope.alias("scope"), *digests)


def _keys(hashing: StableHash, ranges: int, vectors: pa.RecordBatch) -> np.ndarray:
    """Return each vector's bucket key per table. Different scopes collide only by chance."""
    scopes = vectors["scope"].to_numpy().view(np.uint64)
    return to_range_keys(
        hashing.buckets(_normalize_vectors(vectors["vector"])) ^ scopes[:, None], ranges
    )


def _find_cliques(
    vectors: DataFrame, collisions_df: DataFrame, threshold: float
) -> DataFrame:
    """Return each clique member's ``node``, ``clique`` id and clique row count (``inside``).

    Vectors are clustered (``crowd``) by the smallest node in any of their buckets. Members within
    half the threshold angle of their cluster's centroid are guaranteed to be pairwise linked.
    """

    def is_near_centroid(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        cosines = np.einsum(
            "ij,ij->i", _normalize_vectors(embeddings), _normalize_vectors(centroids)
        )
        return pa.array(cosines >= math.sqrt((1 + threshold) / 2) + 1e-9)

    min_nodes_df = stored(
        collisions_df.groupBy("group").agg(F.min("node").alias("first"))
    )
    by_node = skew_safe_join(collisions_df, min_nodes_df, ["group"], "inner").groupBy(
        "node"
    )
    leaders_df = stored(by_node.agg(F.min("first").alias("leader")))
    clusters_df = vectors.join(with_join_hint(leaders_df), "node").withColumn(
        "crowd", F.xxhash64("scope", "leader")
    )
    sample_df = top_n_per_group(
        clusters_df, ["crowd"], ["node"], _VECTORS_PER_CENTROID
    ).select("crowd", "vector")
    centroids_df = stored(
        map_groups(
            sample_df, "crowd", _compute_centroids, "crowd long, centre array<float>"
        )
    )
    members_df = stored(
        skew_safe_join(clusters_df, centroids_df, ["crowd"], "inner")
        .filter(F.arrow_udf(is_near_centroid, "boolean")("vector", "centre"))
        .select("crowd", "node", "copies")
    )
    cliques_df = members_df.groupBy("crowd").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("inside")
    )
    return stored(
        skew_safe_join(members_df, stored(cliques_df), ["crowd"]).select(
            "node", "clique", "inside"
        )
    )


def _compute_centroids(crowds: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each cluster's centroid, skipping singletons and widely dispersed clusters."""
    cluster_ids = crowds["crowd"].to_numpy()
    offsets = run_offsets(cluster_ids)
    sizes = np.diff(offsets)
    means = (
        np.add.reduceat(_normalize_vectors(crowds["vector"]), offsets[:-1])
        / sizes[:, None]
    )
    is_eligible = (sizes > 1) & (np.linalg.norm(means, axis=1) > 0.9)
    lengths = crowds["vector"].value_lengths().to_numpy()[offsets[:-1]][is_eligible]
    values = means[is_eligible][np.arange(means.shape[1]) < lengths[:, None]]
    centroids = to_list_array(lengths_to_offsets(lengths), values.astype(np.float32))
    return pa.record_batch(
        {"crowd": cluster_ids[offsets[:-1]][is_eligible], "centre": centroids}
    )


def _count_links(
    hashing: StableHash, ranges: int, seats: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each linked vector's link count and component representative within these tiles.

    A pair is counted only in the first table where it collides. Pairs within a clique are skipped.
    """
    unit_vectors = _normalize_vectors(seats["vector"])
    keys = _keys(hashing, ranges, seats).T.copy()
    side, group, scope, clique, copies = (
        seats[name].to_numpy()
        for name in ("side", "group", "scope", "clique", "copies")
    )
    nodes, node_indices = np.unique(seats["node"].to_numpy(), return_inverse=True)
    labels = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for start, stop in pairwise(run_offsets(seats["tile"].to_numpy()).tolist()):
        tile = np.arange(start, stop)
        rows = tile[side[tile] != 2]
        columns = tile[side[tile] != 1]
        is_match = unit_vectors[rows] @ unit_vectors[columns].T >= hashing.threshold
        is_match &= (clique[rows, None] != clique[columns]) & (
            scope[rows, None] == scope[columns]
        )
        if not is_match.any():
            continue
        left, right = np.nonzero(np.triu(is_match) if side[start] == 0 else is_match)
        left, right = rows[left], columns[right]
        is_first_collision = _first_common_keys(keys, left, right) == group[start]
        left = left[is_first_collision]
        right = right[is_first_collision]
        np.add.at(link_counts, node_indices[left], copies[right])
        np.add.at(link_counts, node_indices[right], copies[left])
        merge_labels(labels, node_indices[left], node_indices[right])
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "other": nodes[labels[has_links]],
            "links": link_counts[has_links],
        }
    )


def _first_common_keys(
    tables: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each index pair's key in the first table where it collides, or -1 if it never does."""
    common_keys = np.full(len(left), -1)
    pending = np.arange(len(left))
    for keys in tables:
        left_keys = keys[left[pending]]
        is_match = left_keys == keys[right[pending]]
        common_keys[pending[is_match]] = left_keys[is_match]
        pending = pending[~is_match]
        if not len(pending):
            break
    return common_keys


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, nonzero vectors into matrix rows, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
