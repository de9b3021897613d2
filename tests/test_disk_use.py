"""Tests that review text is written compressed and rarely shuffled, using synthetic reviews."""

import gzip

import pytest

from platesift import resume_run
from platesift.operators.joins import excluding
from platesift.plans import corrections, runs, streams
from platesift.sources.tables import KeyedTable, Table
from platesift.sources.warehouse import Warehouse
from tests.support import feed_line, create_df, collect_rows, utc, write_tables
from tests.test_runs import RunWorkspace
from tests.test_scaling import find_plan_nodes

JANUARY = "2024-01-01T00:00:00.0Z"
MARCH = "2024-03-01T00:00:00.0Z"
# The middle line is deliberately malformed, with a byte order mark that must be preserved.
LINES = [
    feed_line(1, 3, "fresh", 7, MARCH),
    "\ufeffnot json",
    feed_line(1, 4, "late", 8, MARCH),
]


@pytest.fixture
def tables(tmp_path):
    return write_tables(
        tmp_path,
        reviews=[
            (1, 1, 1, "first", 5.0, JANUARY, 1),
            (2, 1, 1, "edited", 5.0, MARCH, 1),
            (3, 1, 1, "resent", 5.0, MARCH, 1),
            (4, 1, 2, "other", 6.0, MARCH, 1),
        ],
        review_lines=[(n, 2 + n // 2, line) for n, line in enumerate(LINES)],
        feed_runs=[(2, utc(2024, 3, 2)), (3, utc(2024, 3, 3))],
        erasure_requests=[(1, 1, 4)],
    )


@pytest.fixture
def committed_plans(monkeypatch, capsys):
    """Capture the physical plan of every DataFrame committed to a table."""
    plans, original_commit = [], Table._commit

    def capture_plan_and_commit(table, kind, label, df):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_commit(table, kind, label, df)

    monkeypatch.setattr(Table, "_commit", capture_plan_and_commit)
    return plans


def read_gzipped_lines(directory):
    """Read the lines of all part files under a directory. Every part file must be gzipped."""
    contents = (
        gzip.decompress(part.read_bytes()) for part in sorted(directory.rglob("part-*"))
    )
    return [
        line
        for content in contents
        for line in content.decode("utf-8-sig").split("\n")[:-1]
    ]


def test_compaction_preserves_current_reviews_without_shuffling_text(
    spark, tables, committed_plans
):
    store = Warehouse(spark, tables).open_store(f"{tables}/store")
    rows_before = collect_rows(store.refresh_current())
    committed_plans.clear()
    store.compact()
    assert collect_rows(store.refresh_current()) == rows_before
    assert collect_rows(store.reviews.read().select("text")) == [
        ("edited",),
        ("other",),
    ]
    assert collect_rows(store.archive.read().select("text")) == [("first",)]
    assert not any(
        "text#" in node
        for node in find_plan_nodes("Exchange", "".join(committed_plans))
    )


def test_compaction_selects_correct_rows_from_large_files(spark, tmp_path):
    rows = [
        (n, 1, n % 301, str(n), 5.0, MARCH if n % 3 else JANUARY, 1) for n in range(903)
    ]
    store = Warehouse(spark, write_tables(tmp_path, reviews=rows[:500])).open_store(
        f"{tmp_path}/s"
    )
    store.reviews.append(
        spark.createDataFrame(rows[500:], store.reviews.schema), "later"
    )
    store.compact()
    deduplicated = sorted({(row[2], row[5]): row for row in reversed(rows)}.values())
    assert collect_rows(store.reviews.read()) == [
        row for row in deduplicated if row[5] == MARCH
    ]
    assert collect_rows(store.archive.read()) == [
        row for row in deduplicated if row[5] == JANUARY
    ]


def test_anti_join_is_exact_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("platesift.operators.joins.BROADCAST_ROWS", 10)
    rows = [(None, -1), *((n % 900, n) for n in range(1_000))]
    excluded_keys_df = spark.range(0, 900, 9).selectExpr("int(id) AS key")
    with excluding(
        create_df(spark, rows, "key bigint, number bigint"), excluded_keys_df, ["key"]
    ) as unmatched_df:
        assert collect_rows(unmatched_df.select("number")) == [
            (n,) for _, n in rows if n % 9
        ]


def test_erasure_writes_compressed_outputs_and_tables(spark, tables, tmp_path):
    corrections.erase_reviews(spark, tables, workspace=f"{tmp_path}/work")
    assert read_gzipped_lines(tmp_path / "work/output/valid") == LINES[:1]
    assert read_gzipped_lines(tmp_path / "work/output/invalid") == LINES[1:2]
    assert len(read_gzipped_lines(tmp_path / "work/output/processed")) == 3
    assert {
        part.suffixes[-2] for part in (tmp_path / "work/store").rglob("part-*")
    } == {".zstd"}


def test_reading_several_large_upserts_shuffles_only_keys(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("platesift.operators.joins.BROADCAST_ROWS", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(
        session, str(tmp_path), "key bigint, value string", ["key"], slack=10
    )
    expected = {}
    for step in (1, 2, 3):
        updates_df = session.range(0, 900, step).selectExpr(
            "id AS key", f"'{step}' AS value"
        )
        table.upsert(updates_df, str(step))
        expected |= dict.fromkeys(range(0, 900, step), str(step))
    table.read().explain("formatted")
    plan = capsys.readouterr().out
    assert not any(
        "value#" in node for node in find_plan_nodes("(?:Exchange|Sort)", plan)
    )
    assert collect_rows(table.read()) == sorted(expected.items())


def test_sequential_runs_compress_each_history_snapshot(spark, tables, tmp_path):
    runs.process_runs_in_sequence(spark, tables, workspace=f"{tmp_path}/work")
    assert len(read_gzipped_lines(tmp_path / "work/output/processed")) == 3 + 4


def test_streaming_runs_compress_landing_files_and_outputs(spark, tables, tmp_path):
    metrics_df = streams.stream_process_reviews(
        spark, tables, workspace=f"{tmp_path}/work"
    )
    assert read_gzipped_lines(tmp_path / "work/landing") == LINES
    assert read_gzipped_lines(tmp_path / "work/output/valid") == LINES[::2]
    assert len(read_gzipped_lines(max(tmp_path.glob("work/output/processed/*/*")))) == 4
    assert collect_rows(metrics_df.select("processed_count")) == [(4,)]


def test_quarantine_replay_reads_and_writes_compressed_files(spark, tables, tmp_path):
    outcomes_df = corrections.replay_quarantine(
        spark, tables, workspace=f"{tmp_path}/work"
    )
    assert collect_rows(outcomes_df) == [(LINES[1], "invalid")]
    assert read_gzipped_lines(tmp_path / "work/output/invalid") == [LINES[1]] * 2
    assert len(read_gzipped_lines(tmp_path / "work/output/processed")) == 4 + 4


def test_run_with_history_compresses_feed_and_outputs(spark, tables, tmp_path):
    published_df = runs.process_reviews_with_history(
        spark, tables, workspace=f"{tmp_path}/work"
    )
    assert read_gzipped_lines(tmp_path / "work/input/feed") == LINES
    assert len(read_gzipped_lines(tmp_path / "work/output")) == len(LINES) + 4
    assert collect_rows(published_df.select("text")) == [
        ("edited",),
        ("fresh",),
        ("late",),
        ("other",),
    ]


def test_resumed_run_preserves_compression_setting(spark, tmp_path):
    workspace = RunWorkspace(spark, tmp_path)
    workspace.run(workspace.inputs(LINES), load_only=True, compressed=True)
    resume_run(spark, workspace.store.path)
    assert len(read_gzipped_lines(tmp_path / "out/processed")) == 2
