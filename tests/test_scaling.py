"""Tests for query plan properties that affect performance on large inputs."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from platesift.operators import past_runs
from platesift.operators.bursts import (
    changed_stretches,
    aggregate_low_ratings_by_hour,
    recompute_bursts,
)
from platesift.operators.joins import join_lookup
from platesift.operators.ordered_groups import OrderedGroups, RunningAggregate
from platesift.plans import feeds, history, moderation, publishing, restaurants, steps
from platesift.runtime import checkpoint
from platesift.sources.tables import KeyedTable
from platesift.sources.warehouse import Warehouse
from tests.support import create_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_nodes(node_pattern, plan):
    """Return the descriptions of nodes in a formatted plan whose type matches the pattern."""
    return re.findall(
        rf"^\(\d+\) {node_pattern}.*?\n\n", plan, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "job, shuffles, shuffles_with_text",
    [
        (feeds.rejection_reasons, 0, 0),
        (feeds.validate_with_supplied_schemas, 0, 0),
        (publishing.review_measures, 0, 0),
        (publishing.current_reviews, 1, 1),
        (history.classify_arrivals, 1, 0),
        (history.conflicting_duplicates, 1, 0),
        (history.review_edit_effects, 1, 1),
        (moderation.discard_reasons, 2, 1),
        (moderation.masked_word_forms, 2, 1),
        (steps.agg_average_length, 2, 1),
        (steps.agg_review_age, 2, 0),
    ],
)
def test_jobs_limit_shuffle_count_and_shuffled_text(
    spark, small_tables, plan_of, job, shuffles, shuffles_with_text
):
    plan = plan_of(job(spark, small_tables))
    exchanges = find_plan_nodes("Exchange", plan)
    assert len(exchanges) == shuffles
    assert sum(" text#" in exchange for exchange in exchanges) == shuffles_with_text
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_deduplicates_before_shuffle_and_prunes_text_column(
    spark, small_tables, plan_of
):
    plan = plan_of(restaurants.rating_distribution(spark, small_tables))
    assert "Partial" in find_plan_nodes("WindowGroupLimit", plan)[0]
    assert "text" not in re.search("ReadSchema: .*", plan)[0]


def test_view_masks_once_and_only_when_query_needs_text(spark, small_tables, plan_of):
    view_df = publishing.current_reviews(spark, small_tables)
    ratings_plan = plan_of(view_df.groupBy("restaurant_id").avg("rating"))
    assert "text" not in re.search("ReadSchema: .*", ratings_plan)[0]
    assert plan_of(view_df.filter("swear_word_ratio >= 0.2")).count("aggregate(") == 1


def test_masking_runs_after_deduplication(spark, small_tables, plan_of):
    plan = plan_of(moderation.discard_reasons(spark, small_tables))
    assert plan.index(find_plan_nodes("Window", plan)[-1]) < plan.index(
        "regexp_replace("
    )


def test_filters_do_not_repeat_masking_or_parsing(spark, small_tables, plan_of):
    assert plan_of(steps.filter_processed(spark, small_tables)).count("aggregate(") == 1
    assert plan_of(steps.check_types(spark, small_tables)).count("parseJson(") == 1


def test_reading_upserts_broadcasts_only_small_key_sets(
    spark, tmp_path, plan_of, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    schema = "key bigint, value string"
    table = KeyedTable(session, str(tmp_path), schema, ["key"], slack=10)
    for label in ("first", "second"):
        table.upsert(create_df(session, [(1, label)], schema), label)
    assert not any(
        "value#" in node for node in find_plan_nodes("Exchange", plan_of(table.read()))
    )

    monkeypatch.setattr("platesift.operators.joins.BROADCAST_ROWS", 0)
    no_broadcast_plan = plan_of(table.read())
    assert "Broadcast" not in no_broadcast_plan
    assert not any(
        "value#" in node for node in find_plan_nodes("Exchange", no_broadcast_plan)
    )
    assert not any(
        entry.name.startswith("platesift_") for entry in session.catalog.listTables()
    )

    table.upsert(create_df(session, [(2, "third")], schema), "third")
    monkeypatch.setattr("platesift.operators.joins.BROADCAST_ROWS", 1)
    matched_df = table.near(create_df(session, [(1,)], "key bigint"))
    first_join = find_plan_nodes(r"\w+Join", plan_of(matched_df))[0]
    assert "BroadcastHashJoin" in first_join and "LeftSemi" in first_join
    assert [row.value for row in matched_df.collect()] == ["second"]


def test_small_batch_keys_are_pushed_down_to_scan(spark, tmp_path, plan_of):
    table = KeyedTable(spark, str(tmp_path), "key bigint", ["key"])
    table.upsert(spark.range(1_000).toDF("key"), "first")
    matched_df = table.near(create_df(spark, [(3,), (700,)], "key bigint"))
    assert re.search(r"PushedFilters: \[In\(key, \[3,700\]\)", plan_of(matched_df))


def test_lexicon_impact_does_not_shuffle_text(spark, small_tables, plan_of):
    plan = plan_of(moderation.approx_lexicon_impact(spark, small_tables))
    assert not any(
        "text#" in exchange for exchange in find_plan_nodes("Exchange", plan)
    )


def test_run_summaries_mask_once_and_explode_only_timestamps_across_runs(
    spark, small_tables, plan_of, monkeypatch
):
    checkpoint_plans = []

    def spy_checkpoint(df):
        checkpoint_plans.append(plan_of(df))
        return checkpoint(df)

    monkeypatch.setattr(past_runs, "checkpoint", spy_checkpoint)
    warehouse = Warehouse(spark, small_tables)
    final_plan = plan_of(
        past_runs.summarise_by_run(warehouse.reviews, warehouse.words, warehouse.runs)
    )
    assert (
        sum("regexp_extract_all" in plan for plan in [*checkpoint_plans, final_plan])
        == 1
    )
    (explode_node,) = (
        node for node in find_plan_nodes("Generate", final_plan) if "sequence(" in node
    )
    assert not re.search("rating|growths|characters", explode_node)


def test_skewed_review_key_does_not_add_scans(
    spark, awkward_tables, tight_limits, plan_of
):
    plan = plan_of(history.classify_arrivals(spark, awkward_tables))
    assert "_slice" in plan and len(find_plan_nodes("Scan parquet", plan)) == 1


def test_skewed_group_is_split_across_partitions_with_same_results(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = 240_000
    df = session.range(row_count).selectExpr(
        "id", "if(id % 2 = 0, -1, id div 5) AS key", "hash(id) % 1000 AS value"
    )
    value_col = F.col("value")
    aggregates = {
        "before": RunningAggregate(F.sum, value_col),
        "copies": RunningAggregate(F.sum, F.lit(1), same=("value",)),
        "next": RunningAggregate(F.min, F.col("id"), later=True),
    }
    groups = OrderedGroups(df, ["key"], "id")
    actual_df = groups.with_running(df, aggregates)

    window = Window.partitionBy("key").orderBy("id")
    prior_duplicate_count = (
        F.row_number().over(Window.partitionBy("key", "value").orderBy("id")) - 1
    )
    expected_df = df.select(
        "*",
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.nullif(prior_duplicate_count, F.lit(0)),
        F.lead("id").over(window),
    )
    assert actual_df.count() == row_count
    assert expected_df.exceptAll(actual_df).isEmpty()

    partition_counts_df = actual_df.groupBy(F.spark_partition_id()).agg(
        F.count("before").alias("rows")
    )
    assert (
        max(partition.rows for partition in partition_counts_df.collect())
        < row_count / 4
    )


def test_single_hour_burst_is_salted_when_broadcast_is_disabled(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr("platesift.operators.joins.BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr("platesift.operators.joins.ROWS_PER_SALT", 2_000)
    reviews_df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, -1) AS restaurant_id",
        "id AS review_id",
        "1D AS rating",
        "timestamp_micros(id) AS published_ts",
    )
    low_ratings_df = checkpoint(aggregate_low_ratings_by_hour(reviews_df, max_rating=3))
    existing_bursts_df = (
        low_ratings_df.drop("hour")
        .withColumnRenamed("review_id", "review_count")
        .limit(0)
    )
    bursts_df = recompute_bursts(
        existing_bursts_df,
        low_ratings_df,
        changed_stretches(low_ratings_df, low_ratings_df),
        5,
    )
    assert [(row.restaurant_id, row.review_count) for row in bursts_df.collect()] == [
        (-1, 40_000)
    ]
    assert "_salt" in plan_of(bursts_df)

    hours_df = low_ratings_df.select("restaurant_id", "hour").distinct()
    partition_counts_df = (
        join_lookup(low_ratings_df, hours_df, hours_df.columns)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        max(partition["count"] for partition in partition_counts_df.collect()) < 15_000
    )


def test_salting_supports_unhashable_columns(spark, tight_limits):
    df = spark.range(40).selectExpr(
        "id",
        "id % 2 AS key",
        "map(1, id) AS tags",
        "struct(parse_json(string(id)) AS raw) AS meta",
    )
    assert len(join_lookup(df, spark.range(1).toDF("key"), ["key"]).collect()) == 20
