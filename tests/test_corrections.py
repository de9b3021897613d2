"""Tests for erasure, run withdrawal and lexicon entry removal, using synthetic reviews."""

import gzip
import json

import pyarrow.parquet as pq
import pytest

from platesift import Policy, erase_reviews, withdraw_run
from platesift.cli import main
from platesift.plans import corrections
from platesift.sources.outputs import Outputs
from tests.support import (
    SimulatedCrash,
    fail_before_publishing,
    feed_line,
    create_df,
    snapshot_files,
    collect_rows,
    utc,
    write_tables,
)
from tests.test_runs import INVALID_LINES, POLICY, VALID_LINES, RunWorkspace

MAY_POLICY = Policy(utc(2024, 5, 31))
REQUEST_SCHEMA = "restaurant_id bigint, review_id bigint"


def read_all_file_contents(directory):
    """Concatenate the contents of all files under a directory, even hidden and obsolete ones."""

    def read_decompressed(path):
        return (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )

    return " ".join(
        str(
            pq.read_table(path).to_pylist()
            if path.suffix == ".parquet"
            else read_decompressed(path)
        )
        for path in snapshot_files(directory)
    )


def test_erasure_resumes_after_crash_and_matches_run_without_erased_reviews(
    spark, tmp_path, monkeypatch
):
    source, baseline, erased = (
        RunWorkspace(spark, tmp_path / name) for name in ("site", "fresh", "erased")
    )
    outputs = source.run().outputs(spark)
    source.store.compact()
    baseline.run(
        baseline.inputs([*VALID_LINES[:2], *VALID_LINES[4:8], *INVALID_LINES[:2]])
    )
    requests_df = create_df(
        spark, [(1, 2), (1, 2), (1, 4), (3, 1), (None, 1), (8, 8)], REQUEST_SCHEMA
    )
    new_outputs = Outputs(
        spark, f"{erased.folder}/out", f"{erased.folder}/out/aggregates"
    )

    def run_erasure():
        erase_reviews(
            requests_df, source.store, outputs, erased.store.path, new_outputs
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_before_publishing(patch, "/discarded/")
        run_erasure()
    run_erasure()
    assert erased.published() == baseline.published()
    assert not any(
        text in read_all_file_contents(erased.folder) for text in ("er edit", "stars")
    )
    snapshot = snapshot_files(tmp_path)
    run_erasure()
    assert snapshot_files(tmp_path) == snapshot


def test_erasure_job_leaves_no_erased_text_in_workspace(spark, tmp_path):
    published_at = "2024-03-01T00:00:00.0Z"
    tables = write_tables(
        tmp_path,
        reviews=[
            (1, 1, 1, "private", 5.0, "2024-01-01T00:00:00.0Z", 1),
            (2, 1, 2, "ok", 6.0, published_at, 1),
        ],
        review_lines=[
            (n, 2, feed_line(1, 1, "private", n, published_at)) for n in (0, 1)
        ],
        erasure_requests=[(1, 1, 1)],
    )
    workspace = tmp_path / "work"
    expected = [(1, 1, 1, 0, 0, 0, 1, 0, 1, 6.0, 2, 31, 31, 31)]
    assert (
        collect_rows(corrections.erase_reviews(spark, tables, workspace=str(workspace)))
        == expected
    )
    assert "private" not in read_all_file_contents(workspace)
    snapshot = snapshot_files(workspace)
    assert (
        collect_rows(corrections.erase_reviews(spark, tables, workspace=str(workspace)))
        == expected
    )
    assert snapshot_files(workspace) == snapshot


def test_withdrawal_restores_archived_versions_and_is_idempotent(spark, tmp_path):
    workspace = RunWorkspace(spark, tmp_path)
    workspace.run(
        workspace.inputs([VALID_LINES[3], VALID_LINES[4]], words=[], tag="1"),
        MAY_POLICY,
    )
    bad_run = workspace.run(
        workspace.inputs([VALID_LINES[2], VALID_LINES[5]], tag="2"), MAY_POLICY
    )
    workspace.store.compact()
    output_dir = f"{workspace.folder}/out"
    output_args = ["--output", output_dir, "--aggregations", f"{output_dir}/aggregates"]
    main(["withdraw", str(bad_run.run_id), *output_args, "--now", "2024-06-01"], spark)

    assert workspace.texts("processed") == {"older edit", "scum a b c d"}
    assert (
        workspace.store.archive.read().isEmpty()
        and workspace.store.words.read().isEmpty()
    )
    snapshot = snapshot_files(tmp_path)
    withdraw_run(
        workspace.store, bad_run.run_id, output_dir, f"{output_dir}/aggregates", POLICY
    )
    assert snapshot_files(tmp_path) == snapshot


def test_remaining_lexicon_entry_matches_after_entry_removal(spark, tmp_path):
    texts = ["Slop bucket", "ÉCRÔZZé *****", "sloth", "dump"]
    tables = write_tables(
        tmp_path,
        reviews=[
            (n, 1, n, text, 5.0, "2024-01-01T00:00:00.0Z", 1)
            for n, text in enumerate(texts)
        ],
        inappropriate_words=[
            (n, word, 1)
            for n, word in enumerate(["SLOP", "slop bucket", "Écrôzz", "slop", "du"])
        ],
    )
    workspace, snapshots = str(tmp_path / "work"), []
    for _ in range(2):
        changed_df = corrections.unmask_after_entry_removal(
            spark, tables, workspace=workspace
        )
        assert collect_rows(changed_df) == [
            (1, 0, "***** bucket", "*****", 0.5, 1.0, False),
            (1, 1, "***** *****", "ÉCRÔZZé *****", 1.0, 0.5, False),
        ]
        snapshots.append(snapshot_files(workspace))
    assert snapshots[0] == snapshots[1]


def test_quarantine_replay_assigns_all_outcomes_in_feed_order(spark, tmp_path):
    def build_line(review_id, month, text="x", **extra_fields):
        base_line = feed_line(1, review_id, text, 5, f"2024-0{month}-01T00:00:00.0Z")
        return json.dumps({**json.loads(base_line), **extra_fields})

    expected = [
        (build_line(1, 2, note=1), "duplicate"),
        (build_line(1, 1, photos=["a"]), "superseded"),
        (build_line(1, 3, channel="app", appVersion=2), "updated"),
        (build_line(2, 1, photos=7), "inserted"),
        *(
            (build_line(2, 1, "x" * 100 * n, helpfulVotes=n), "duplicate")
            for n in range(1, 9)
        ),
        (build_line(3, 1, channel="app"), "invalid"),
        (build_line(3, 1, "x" * 99, helpfulVotes=1), "invalid"),
        (build_line(3, 1, photos=["a", "b"]), "invalid"),
        ("", "invalid"),
    ]
    lines = [(n, 1, text) for n, text in enumerate([*dict(expected), build_line(1, 2)])]
    replayed_df = corrections.replay_quarantine(
        spark, write_tables(tmp_path, review_lines=lines)
    )
    assert collect_rows(replayed_df) == sorted(expected)
