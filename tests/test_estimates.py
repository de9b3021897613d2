"""Tests that estimates match the exact results within their documented error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from platesift.operators import estimates
from platesift.plans.common_sql import WITH, age, moderated
from platesift.plans.defaults import REPORTING_POLICY
from platesift.plans.history import approx_history_growth
from platesift.plans.moderation import approx_lexicon_impact
from platesift.plans.restaurants import approx_review_quantiles
from tests.support import assert_same_rows, connect_duckdb, collect_rows, word_list


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_history_growth_is_within_tolerance(spark, tables):
    exact = connect_duckdb(tables).sql("""
        SELECT run, count(*), count(DISTINCT (restaurant_id, review_id)),
               count(DISTINCT restaurant_id)
        FROM (SELECT DISTINCT run_id AS run FROM reviews) JOIN reviews ON run_id <= run
        GROUP BY run ORDER BY run""")
    assert collect_rows(approx_history_growth(spark, tables)) == [
        (
            run_id,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for run_id, row_count, *distinct_counts in exact.fetchall()
    ]


def test_quantiles_are_within_rank_error(spark, tables):
    reviews = defaultdict(list)
    exact = connect_duckdb(tables).sql(
        f"{WITH} SELECT restaurant_id, length(text), {age()} FROM current"
    )
    for restaurant_id, *metrics in exact.fetchall():
        reviews[restaurant_id].append(metrics)

    actual = collect_rows(approx_review_quantiles(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (key, len(rows)) for key, rows in reviews.items()
    )
    for restaurant_id, count, *quantiles in actual:
        lengths, ages = zip(*reviews[restaurant_id])
        quantile_specs = [(lengths, 0.5), (lengths, 0.95), (ages, 0.5), (ages, 0.95)]
        for (values, probability), quantile in zip(quantile_specs, quantiles):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.01) * count
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.01) * count
            )


def test_lexicon_impact_is_exact_by_default(spark, tables):
    exact = connect_duckdb(tables).sql(
        f"""{WITH}
        SELECT count(*), avg(CAST(earlier.text <> later.text AS INT)),
               avg(CAST(earlier.offensive AS INT)), avg(CAST(later.offensive AS INT))
        FROM current earlier JOIN ({moderated("latest", "all_words")}) later USING (id)"""
    )
    assert_same_rows(approx_lexicon_impact(spark, tables), exact.fetchall())


def test_lexicon_impact_samples_deterministically_by_review_key(spark):
    """Every review has an offensive old version; 10% of current versions contain the new entry."""
    review_id = F.col("id") % 100_000
    is_current = F.col("id") >= 100_000
    text = (
        F.when(~is_current, "gronx")
        .when(review_id % 10 == 0, "blarp")
        .otherwise("fine")
    )
    history_df = spark.range(200_000).select(
        "id",
        F.lit(1).cast("bigint").alias("restaurant_id"),
        review_id.alias("review_id"),
        text.alias("text"),
        F.format_string("202%d-01-01T00:00:00.0Z", is_current.cast("int")).alias(
            "published_at"
        ),
    )
    lexicons = word_list(spark, "gronx"), word_list(spark, "blarp")
    first, second = (
        estimates.estimate_lexicon_impact(
            df, *lexicons, REPORTING_POLICY, fraction=0.2
        ).first()
        for df in (history_df, history_df.repartition(3))
    )
    expected_share = pytest.approx(0.1, abs=0.01)
    assert (
        tuple(first) == tuple(second) == (100_000, expected_share, 0.0, expected_share)
    )
    assert first.changed_share != 0.1
