"""Test tokenization, batching, joins, tiling and connected components against reference results."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from platesift.llm.arrays import slice_by_bytes, rebatch_by_key
from platesift.llm.cluster import skew_safe_join, stored
from platesift.llm.components import connected_components
from platesift.llm.tiles import pair_tiles
from platesift.llm.words import tokenize_alphanumeric, tokenize_on_whitespace
from platesift.runtime import get_checkpoint_dir
from tests.llm.support import WORD, sorted_rows, find_connected_components


@settings(deadline=None)
@given(
    st.lists(st.text("ab \t\n\x0b\x00\x1cé 字😀", max_size=40), min_size=1, max_size=6)
)
def test_whitespace_tokenizer_matches_regex_and_hashes_by_content(texts):
    words = tokenize_on_whitespace(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in WORD.findall(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(WORD.findall(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_alphanumeric_tokenizer_drops_unicode_punctuation_except_requested_marks():
    words = tokenize_alphanumeric(
        pa.array(["ÉCOLE—it’s «Fine»!", "", "測試ok 3.5"]), "!"
    )
    assert words.strings().to_pylist() == "école it s fine ! 測 試 ok 3 5".split()
    assert words.counts.tolist() == [5, 0, 5]


def test_slice_by_bytes_covers_all_texts_including_oversized():
    texts = pa.array(["a" * 3, "", "b" * 50, "c", "d" * 9, "e"])
    assert [len(texts[batch_slice]) for batch_slice in slice_by_bytes(texts, 10)] == [
        3,
        2,
        1,
    ]


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_keeps_each_group_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_stored_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in stored(spark.range(3)).inputFiles()
    )


def test_salted_join_matches_regular_left_join(spark, no_broadcasts):
    skewed_df = spark.range(90).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 7)) AS key"
    )
    lookup_df = stored(spark.range(50).selectExpr("id AS key", "-id AS value"))
    joined_df = skew_safe_join(skewed_df, lookup_df, ["key"])
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert sorted_rows(joined_df) == sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )


def test_connected_components_of_chain_and_star_exceeding_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("platesift.llm.components.LINKS_PER_TASK", 60)
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, leaf) for leaf in range(900, 1_100)),
        (5_000, 5_001),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "node long, other long")
    )
    assert dict(result_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_tiles_cover_cross_clique_pairs_once_and_scale_linearly_for_large_clique(spark):
    cliques = {node: 0 if node < 200 else node for node in range(230)}
    members = [(1, node, 0.1, clique) for node, clique in cliques.items()]
    schema = "group long, node long, weight double, clique long"
    assignments = pair_tiles(spark.createDataFrame(members, schema)).collect()
    pair_counts = Counter(
        tuple(sorted((left.node, right.node)))
        for left, right in combinations(assignments, 2)
        if left.tile == right.tile
        and left.clique != right.clique
        and left.side + right.side in (0, 3)
    )
    assert pair_counts == Counter(
        pair for pair in combinations(cliques, 2) if pair[1] >= 200
    )
    assert len(assignments) < 8 * len(members)
    assert max(Counter(assignment.tile for assignment in assignments).values()) < 40
