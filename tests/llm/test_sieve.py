"""Test that the bitmap pre-filter affects only which rows are shuffled, never the join result."""

import pytest

from platesift.llm.sieve import flag_join_candidates, sparse_join
from tests.llm.support import sorted_rows


def test_flags_all_matching_rows_with_few_false_positives(spark):
    input_df = spark.range(200_000).selectExpr("int(id) AS id")
    flagged_df = flag_join_candidates(input_df, spark.range(0, 200_000, 20), "id")
    counts = dict(
        flagged_df.filter("suspect").groupBy(flagged_df.key % 20 == 0).count().collect()
    )
    assert counts[True] == 10_000
    assert counts[False] < 190_000 / 25
    assert (
        "Exchange hashpartitioning"
        not in flagged_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_with_saturated_bitmap_matches_regular_join(
    spark, no_broadcasts, monkeypatch, how
):
    monkeypatch.setattr("platesift.llm.sieve.MOST_PAGES", 1)
    ids = [None, None, *range(-50, 300), *[6] * 20]
    schema = "id int, key string, row string, suspect string, page string, _salt string"
    input_df = spark.createDataFrame(
        [(n, *[str(i)] * 5) for i, n in enumerate(ids)], schema
    )
    lookup_df = spark.range(60_000).selectExpr("id div 2 * 3 AS id", "id AS found")
    joined_df = sparse_join(input_df, lookup_df, "id", how)
    expected_df = input_df.join(lookup_df, "id", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted_rows(joined_df) == sorted_rows(expected_df)


def test_anti_join_with_empty_table_keeps_all_rows(spark, no_broadcasts):
    input_df = spark.range(3)
    assert sorted_rows(
        sparse_join(input_df, spark.range(0), "id", "left_anti")
    ) == sorted_rows(input_df)
