"""Tests that storage preserves order and content across retries, failures and compaction."""

import gzip

import pytest

from platesift import runtime
from platesift.batch.merges import LatestReviews, RestaurantSummaries, merge_outcome
from platesift.operators.validation import check_reviews
from platesift.plans.feeds import load_lexicon, repair_quarantine
from platesift.plans.publishing import backfill_run_summaries
from platesift.policy import Policy
from platesift.sources.lines import export_lines, number_lines, read_lines
from platesift.sources.tables import KeyedTable, Table
from platesift.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    fail_before_publishing,
    create_feed_df,
    create_df,
    create_history_df,
    read_part_lines,
    snapshot_files,
    collect_rows,
    utc,
    word_list,
    write_tables,
)

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(900)]
    (tmp_path / "day-9").write_text("\n".join(lines[:400]) + "\n")
    (tmp_path / "day-10").write_bytes("\r\n".join(lines[400:800]).encode())
    (tmp_path / "day-11.gz").write_bytes(gzip.compress("\n".join(lines[800:]).encode()))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "0")

    filtered_df = read_lines(small_split_session, str(tmp_path)).filter(
        "line NOT LIKE '%3'"
    )
    expected = list(enumerate((line for line in lines if not line.endswith("3")), 1))
    assert (
        collect_rows(
            number_lines(runtime.checkpoint(filtered_df)).select("position", "line")
        )
        == expected
    )


def test_exported_lines_round_trip_verbatim_and_in_order(spark, tmp_path):
    lines = [
        "\ufeffa",
        "\ufeff",
        "",
        " \t",
        "\x00\u2028\x85",
        "\ufeffb",
        "same",
        "same",
        "",
    ]
    export_lines(create_feed_df(spark, *lines), f"{tmp_path}/feed")
    numbered_df = number_lines(
        runtime.checkpoint(read_lines(spark, f"{tmp_path}/feed"))
    )
    assert collect_rows(numbered_df.select("position", "line")) == list(
        enumerate(lines, 1)
    )


def test_new_ids_continue_from_stored_ids_in_run_order(spark, tmp_path):
    pending_lines = [(1, -10, "a"), (2, -2, "b"), (3, 9, "c"), (4, 10, "d")]
    tables = write_tables(
        tmp_path, inappropriate_words=[(-7, "old", -20)], word_lines=pending_lines
    )
    loaded_rows = collect_rows(load_lexicon(spark, tables).select("id", "word"))
    assert loaded_rows == list(enumerate(["old", "a", "b", "c", "d"], -7))


def test_commits_are_idempotent_by_label(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    assert (collect_rows(table.read()), table.latest("key")) == ([], 0)
    batches = [
        ([(1, "a")], "one"),
        ([(2, "b")], "two"),
        ([(9, "z")], "one"),
        ([], "none"),
    ]
    for rows, label in batches:
        table.append(create_df(spark, rows, KEY_VALUE_SCHEMA), label)
    assert (collect_rows(table.read()), table.latest("key")) == (
        [(1, "a"), (2, "b")],
        2,
    )

    snapshot_df = table.read()
    table.replace(snapshot_df.filter("key = 2"), "shrunk")
    assert collect_rows(table.read()) == [(2, "b")]
    assert len(collect_rows(snapshot_df)) == 2
    assert len(table.obsolete_paths()) == 3


def test_small_file_compaction_preserves_change_feed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("platesift.sources.tables.MAX_LOOSE_PARTS", 3)
    table = Table(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    for key in range(7):
        table.append(create_df(spark, [(key, "a")], KEY_VALUE_SCHEMA), str(key))
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 3
    assert collect_rows(table.read()) == [(key, "a") for key in range(7)]
    assert collect_rows(table.changed_since(2)) == [(key, "a") for key in range(2, 7)]
    assert collect_rows(table.appended("5")) == [(5, "a")]


def test_table_can_be_initialised_from_partitioned_data(spark, tmp_path):
    create_df(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA).write.partitionBy(
        "key"
    ).parquet(f"{tmp_path}/old")
    table = Table(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    table.adopt(f"{tmp_path}/old")
    table.append(create_df(spark, [(3, "c")], KEY_VALUE_SCHEMA), "more")
    assert collect_rows(table.read()) == [(1, "a"), (2, "b"), (3, "c")]
    with pytest.raises(ValueError, match="other content"):
        table.adopt(f"{tmp_path}/other")


def test_failed_commit_leaves_no_files(spark, tmp_path, monkeypatch):
    fail_before_publishing(monkeypatch, "table", OSError)
    with pytest.raises(OSError):
        Table(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA).append(
            create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA), "one"
        )
    assert snapshot_files(tmp_path) == {}


def test_upserts_replace_all_rows_for_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("platesift.sources.tables.MAX_PENDING_UPSERTS", 8)
    table = KeyedTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA, ["key"])
    table.upsert(
        create_df(spark, [(0, "old"), (99, "untouched")], KEY_VALUE_SCHEMA), "start"
    )
    rows_by_key = {}
    for batch_id in range(11):
        key = batch_id % 3
        rows_by_key[key] = [
            (key, f"{batch_id}{suffix}") for suffix in "ab"[: batch_id % 2 + 1]
        ]
        table.upsert(
            create_df(spark, rows_by_key[key], KEY_VALUE_SCHEMA), f"step_{batch_id}"
        )
        expected = sorted(row for rows in rows_by_key.values() for row in rows)
        assert collect_rows(table.read()) == [*expected, (99, "untouched")]
    assert table.obsolete_paths()
    assert collect_rows(table.changed_since(1)) == expected

    retained_commits = table.changes()[len(table.obsolete_paths()) :]
    monkeypatch.setattr(table, "changes", lambda: retained_commits)
    assert collect_rows(table.changed_since(1)) == [*expected, (99, "untouched")]


def test_upsert_compaction_threshold_scales_with_table_size(
    spark, tmp_path, tight_limits
):
    table = KeyedTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA, ["key"], slack=0.5)
    for batch_id, batch_size in enumerate([10, 2, 2, 2]):
        table.upsert(
            create_df(
                spark,
                [(key, str(batch_id)) for key in range(batch_size)],
                KEY_VALUE_SCHEMA,
            ),
            str(batch_id),
        )
        assert bool(table.obsolete_paths()) == (batch_id == 3)
        assert collect_rows(table.read()) == [
            (key, str(batch_id * (key < 2))) for key in range(10)
        ]


def test_compaction_recovers_from_crash(spark, awkward_tables, tmp_path, monkeypatch):
    store = Warehouse(spark, awkward_tables).open_store(str(tmp_path))
    source_files = snapshot_files(awkward_tables)
    original_rows = collect_rows(store.reviews.read())
    current_rows = collect_rows(store.refresh_current())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_before_publishing(patch, "/reviews/")
        store.compact()
    assert collect_rows(store.reviews.read()) == original_rows

    store.compact()
    active_rows = collect_rows(store.reviews.read())
    archived_rows = collect_rows(store.archive.read())
    assert [row[0] for row in active_rows] == [row[0] for row in current_rows]
    assert (
        len(set(active_rows + archived_rows))
        == len(active_rows + archived_rows)
        < len(original_rows)
    )
    assert set(active_rows + archived_rows) < set(original_rows)
    assert collect_rows(store.refresh_current()) == current_rows

    compacted_files = snapshot_files(tmp_path)
    store.compact()
    assert (snapshot_files(tmp_path), snapshot_files(awkward_tables)) == (
        compacted_files,
        source_files,
    )


def test_merging_reviews_is_idempotent(spark, tmp_path):
    existing_df = create_history_df(
        spark,
        (1, 1, "oldest", 2.0, "2020-01-01T00:00:00.0Z"),
        (2, 1, "stays", 5.0, "2024-01-01T00:00:00.0Z"),
    )
    incoming_df = create_history_df(
        spark,
        (1, 1, "edited", None, "2024-03-30T00:00:00.0Z"),
        (2, 1, "same instant", 9.0, "2024-1-1T0:0:0.00Z"),
        (3, 1, "new", 7.0, "2024-03-31T00:00:00.0Z"),
    )
    latest_reviews = LatestReviews(spark, f"{tmp_path}/latest")
    summaries = RestaurantSummaries(
        spark, str(tmp_path), word_list(spark), Policy(utc(2024, 4, 1))
    )
    for target in (latest_reviews, summaries):
        target.merge(existing_df, "held")
        target.merge(incoming_df, "sent")
        outcomes_df = target.table.read().select("restaurant_id", merge_outcome("sent"))
        assert collect_rows(outcomes_df) == [
            (1, "updated"),
            (2, "unchanged"),
            (3, "inserted"),
        ]
        merged_rows = collect_rows(target.table.read())
        target.merge(incoming_df, "sent")
        target.merge(incoming_df, "resent")
        assert collect_rows(target.table.read()) == merged_rows
    assert merged_rows[0][:5] == (1, 1, None, 6, 2)


def test_repeated_backfill_overwrites_each_run_partition(
    spark, small_tables, awkward_tables, tmp_path
):
    backfill_run_summaries(spark, small_tables, str(tmp_path))
    rerun_df = backfill_run_summaries(spark, awkward_tables, str(tmp_path))
    assert collect_rows(rerun_df) == collect_rows(
        backfill_run_summaries(spark, awkward_tables)
    )
    partition_dirs = {path.split("/")[-2] for path in rerun_df.inputFiles()}
    assert partition_dirs == {f"run_id={run_id}" for run_id in (1, 2, 3, 4)}


def test_every_invalid_line_is_repaired_or_quarantined(spark, awkward_tables, tmp_path):
    repaired_ids = {
        row[0]
        for row in collect_rows(repair_quarantine(spark, awkward_tables, str(tmp_path)))
    }
    recovered_df = check_reviews(read_lines(spark, f"{tmp_path}/recovered"))
    assert (
        collect_rows(recovered_df.select("is_valid"))
        == [(True,)] * len(repaired_ids)
        != []
    )

    invalid_df = check_reviews(Warehouse(spark, awkward_tables).feed).filter(
        "NOT is_valid"
    )
    unrepaired_lines = [
        line
        for line_id, line in collect_rows(invalid_df.select("line_id", "line"))
        if line_id not in repaired_ids
    ]
    assert sorted(read_part_lines(f"{tmp_path}/quarantine")) == sorted(unrepaired_lines)


def test_workspaces_get_unique_paths_under_checkpoint_dir(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    first_path, second_path = (runtime.new_workspace(spark, "test") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(f"{tmp_path}/")


def test_workspace_on_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_workspace(spark, "test")
