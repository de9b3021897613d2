"""Test near-duplicate embedding clusters against all-pairs cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from platesift.llm import embedding_dedup
from platesift.llm.collisions import find_shared_buckets
from platesift.llm.embedding_dedup import StableHash, find_near_duplicate_vectors
from platesift.llm.jobs import near_duplicate_embeddings
from platesift.llm.tiles import pair_tiles
from tests.llm.support import sorted_rows, find_connected_components, get_table_rows

EMBEDDING_SCHEMA = (
    "vec_id long, embedding array<double>, label int, node string, vector string"
)


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], EMBEDDING_SCHEMA
    )


def expected_embedding_duplicates(rows):
    unit_vectors = {
        n: (np.array(vector) / np.linalg.norm(vector), label)
        for n, vector, label in rows
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(unit_vectors.items(), 2)
        if left[1] == right[1] and left[0] @ right[0] >= 0.98
    ]
    component = find_connected_components(unit_vectors, edges)
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=max(unit_vectors) + 1)
    return [(n, int(degrees[n]), component[n], component[n] == n) for n in unit_vectors]


def test_job_matches_brute_force_on_sample_vectors(spark, small_tables):
    rows = get_table_rows(small_tables, "embeddings", "vec_id", "embedding", "label")
    assert sorted_rows(near_duplicate_embeddings(spark, small_tables)) == sorted_rows(
        expected_embedding_duplicates(rows)
    )


def test_finds_all_edges_in_tight_and_loose_clusters(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr("platesift.llm.embedding_dedup.VECTORS_PER_BLOCK", 16)
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((40, 32))
    spreads = [(0, 0.01)] * 100 + [(0, 0.2)] * 60 + [(0, 0)] * 20 + [(1, 0.14)] * 80
    spreads += [(i % 40, 0.12) for i in range(120)]
    rows = [
        (
            n,
            (centroids[cluster] + spread * rng.standard_normal(32)).tolist(),
            int(n % 7 == 0),
        )
        for n, (cluster, spread) in enumerate(spreads)
    ]
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, rows), label_column="label"
    )
    assert sorted_rows(result_df) == sorted_rows(expected_embedding_duplicates(rows))


def test_skips_tiling_for_cluster_without_central_member_and_near_threshold_pair(
    spark, monkeypatch
):
    tile_row_counts = []

    def spy_pair_tiles(members_df):
        tiles_df = pair_tiles(members_df)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "pair_tiles", spy_pair_tiles)
    axes = np.eye(32)
    cluster = [axes[0] + sign * 0.09 * axis for axis in axes[1:] for sign in (-1, 1)]
    pair = [axes[1], axes[1] + 0.19 * axes[2]]
    rows = [(n, vector.tolist(), int(n < 2)) for n, vector in enumerate(pair + cluster)]
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, rows), label_column="label"
    )
    assert sorted_rows(result_df) == sorted_rows(expected_embedding_duplicates(rows))
    assert tile_row_counts == [0]


def test_shared_buckets_are_complete_and_skewed_bucket_spans_partitions(spark):
    def get_bucket_keys(batch):
        nodes = batch["node"].to_numpy()
        unique_keys = 3 << 32 | nodes
        return np.column_stack(
            [
                unique_keys,
                unique_keys,
                5 << 32 | nodes % 99_990,
                np.full_like(nodes, 2**32 - 1),
            ]
        )

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    buckets_df = find_shared_buckets(
        session.range(100_000).toDF("node"), get_bucket_keys
    )
    buckets_pdf = (
        buckets_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    in_skewed_bucket = buckets_pdf.group == 2**32 - 1
    assert sorted(buckets_pdf.node[in_skewed_bucket]) == list(range(100_000))
    assert sorted(buckets_pdf.node[~in_skewed_bucket]) == [
        *range(10),
        *range(99_990, 100_000),
    ]
    assert buckets_pdf.task.value_counts().max() < 40_000


def test_distinct_vectors_with_same_id_keep_separate_edges(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [0.0, 1.0], 1),
        (3, [1.0, 0.01], 1),
        (3, [0.01, 1.0], 1),
    ]
    assert sorted_rows(
        find_near_duplicate_vectors(create_embeddings_df(spark, rows))
    ) == sorted_rows(
        [(1, 1, 1, True), (2, 1, 2, True), (3, 1, 1, False), (3, 1, 2, False)]
    )


@pytest.mark.parametrize("collection, strangers", [(100, 0.005), (10**7, 1e-9)])
def test_recall_at_exact_threshold(collection, strangers):
    lsh = StableHash().sized_for(collection)
    bases = np.linalg.qr(np.random.default_rng(1).standard_normal((3_000, 64, 2))).Q
    paired_vectors = bases[:, :, 0], bases @ [0.98, math.sqrt(1 - 0.98**2)]
    left, right = map(lsh.buckets, paired_vectors)
    assert (left == right).any(axis=1).mean() > 0.998
    assert (left[1:] == right[:-1]).any(axis=1).mean() < strangers


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    singletons += [
        (120, [1.0, 2.0], None),
        (121, [1.0, 2.0], None),
        (122, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [(1, [1.0, 2.0], 1), (2, [1e300, 2e300], 1), (3, [1e-300, 2e-300], 1)]
    rows = [
        *singletons,
        *duplicates,
        (4, [5.0, 0.0], 2),
        (4, [5.0, 0.0], 2),
        (None, [1.0, 2.0], 1),
    ]
    assert sorted_rows(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, rows), label_column="label"
        )
    ) == sorted_rows(
        [(n, 0, n, True) for n, _, _ in singletons]
        + [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (None, 0, None, True)]
        + [(4, 1, 4, True)] * 2
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []
