"""End-to-end pipeline tests, from input files to published outputs, using synthetic reviews."""

import json
import re
import shlex
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from platesift import (
    Policy,
    ReviewStore,
    SchemaError,
    process_reviews,
    register_views,
    resume_run,
)
from platesift.batch.runs import republish
from platesift.cli import main, get_builtin_jobs
from platesift.operators.moderation import remasked
from platesift.schemas import REVIEW_SCHEMA
from tests.support import (
    SimulatedCrash,
    fail_before_publishing,
    feed_line,
    read_part_lines,
    snapshot_files,
    collect_rows,
    utc,
)

POLICY = Policy(utc(2024, 6, 1))
VALID_LINES = [
    feed_line(1, 1, "first copy", 4, "2024-05-01T00:00:00.000Z"),
    feed_line(1, 1, "second copy", 9, "2024-05-01T00:00:00.000Z"),
    feed_line(1, 2, "newer edit", 8, "2024-05-22T00:00:00.000Z"),
    feed_line(1, 2, "older edit", 2, "2024-01-01T00:00:00.000Z"),
    feed_line(1, 3, "scum a b c d", 1, "2024-05-30T12:00:00.000Z"),
    feed_line(2, 1, "old but clean", 7, "2023-05-31T23:59:59.999Z"),
    feed_line(2, 2, "Scummy place", 2, "2022-06-01T00:00:00.000Z"),
    feed_line(2, 3, "on the cutoff", 10, "2023-06-01T00:00:00.000Z"),
    feed_line(3, 1, "***** five stars", 10, "2024-06-02T12:00:00.000Z"),
]
INVALID_LINES = [
    "",
    "  not json ",
    feed_line(1, 4, "no stars", 0, "2024-05-01T00:00:00.000Z"),
]


class RunWorkspace:
    """A test directory containing a run's inputs and outputs."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.store = ReviewStore(spark, f"{folder}/out/store")
        folder.mkdir(exist_ok=True)

    def inputs(
        self,
        lines=(*VALID_LINES, *INVALID_LINES),
        words=(" scum", ""),
        schema=REVIEW_SCHEMA,
        tag="",
    ):
        file_contents = {
            "feed": "\n".join(lines),
            "schema": json.dumps(schema),
            "words": "\n".join(words),
        }
        for name, text in file_contents.items():
            path = self.folder / f"{name}{tag}"
            if not path.exists() or path.read_text() != text:
                path.write_text(text)
        return [f"{self.folder}/{name}{tag}" for name in file_contents]

    def run(self, input_paths=None, policy=POLICY, **options):
        output_dirs = (f"{self.folder}/out", f"{self.folder}/out/aggregates")
        paths = (*(input_paths or self.inputs()), *output_dirs)
        return process_reviews(self.spark, *paths, policy=policy, **options)

    def published(self, run_stamp=POLICY.stamp):
        datasets = ("valid", "invalid", "processed", "discarded", "aggregates")
        return {
            name: sorted(
                read_part_lines(f"{self.folder}/out/{name}/run_stamp={run_stamp}")
            )
            for name in datasets
        }

    def texts(self, dataset, run_stamp=POLICY.stamp):
        return {json.loads(line)["text"] for line in self.published(run_stamp)[dataset]}


@pytest.fixture
def site(spark, tmp_path):
    return RunWorkspace(spark, tmp_path)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    workspace = RunWorkspace(spark, tmp_path_factory.mktemp("finished"))
    workspace.run()
    return workspace


def test_valid_and_invalid_lines_are_written_verbatim(finished):
    assert finished.published()["valid"] == sorted(VALID_LINES)
    assert finished.published()["invalid"] == sorted(INVALID_LINES)


def test_review_with_one_violation_is_both_processed_and_discarded(finished):
    single_violation_texts = {"***** a b c d", "old but clean", "***** five stars"}
    assert finished.texts("processed") == single_violation_texts | {
        "first copy",
        "newer edit",
        "on the cutoff",
    }
    assert finished.texts("discarded") == single_violation_texts | {"***** place"}


def test_published_records_match_output_format(finished):
    assert finished.published()["processed"][0] == (
        '{"restaurantId":1,"reviewId":1,"text":"first copy","rating":4.0,'
        '"publishedAt":"2024-05-01T00:00:00.000Z"}'
    )
    template = (
        '{"restaurantId":%s,"reviewCount":%s,"averageRating":%s,"averageReviewLength":%s,'
        '"reviewAge":{"oldest":%s,"newest":%s,"average":%s}}'
    )
    assert finished.published()["aggregates"] == [
        template % (1, 3, 4.33, 11, 31, 1, 14),
        template % (2, 3, 6.33, 12, 731, 366, 487),
        template % (3, 1, 10.0, 16, -1, -1, -1),
    ]


def test_registered_views_are_queryable(spark, finished):
    register_views(finished.store, POLICY)
    assert collect_rows(
        spark.sql("SELECT count(*) FROM current_reviews WHERE is_outdated")
    ) == [(2,)]
    assert collect_rows(
        spark.sql("SELECT sum(review_count) FROM restaurant_summary")
    ) == [(7,)]


def test_views_reflect_store_and_reference_time_changes(spark, site, capsys):
    session = spark.newSession()
    register_views(ReviewStore(session, site.store.path))

    def query_counts():
        query = "SELECT count(*), count_if(is_outdated), count_if(swear_word_ratio > 0)"
        return collect_rows(session.sql(f"{query} FROM current_reviews"))

    assert query_counts() == [(0, 0, 0)]
    site.run(load_only=True)
    assert query_counts() == [(7, 7, 3)]
    site.store.compact()
    session.sql("SET VARIABLE review_clock = TIMESTAMP '2024-06-01 00:00:00Z'")
    assert query_counts() == [(7, 2, 3)]
    assert session.table("reviews").count() == 7

    session.sql(
        "SELECT restaurant_id, avg(rating) FROM current_reviews GROUP BY 1"
    ).explain("formatted")
    assert not re.search("ReadSchema: .*text", capsys.readouterr().out)


def test_changed_input_with_same_path_and_reference_time_starts_new_run(site):
    first_run = site.run(site.inputs(VALID_LINES[:1]))
    second_run = site.run(site.inputs(VALID_LINES[1:3]))
    assert (first_run.run_id, second_run.run_id, site.store.reviews.read().count()) == (
        1,
        2,
        3,
    )
    with pytest.raises(ValueError, match="other paths or files"):
        site.run(site.inputs(VALID_LINES[3:]), name=first_run.name)


def test_incomplete_run_resumes_with_default_policy(site):
    incomplete_run = site.run(policy=None, load_only=True)
    assert site.run(policy=None) == incomplete_run
    assert site.store.reviews.read().count() == len(VALID_LINES)
    assert len(site.published(incomplete_run.policy.stamp)["aggregates"]) == 3


def test_resumed_run_excludes_reviews_from_later_runs(spark, site):
    earlier_policy = Policy(utc(2024, 5, 31))
    incomplete_run = site.run(
        site.inputs(VALID_LINES[:1], tag="1"), earlier_policy, load_only=True
    )
    site.run(site.inputs(VALID_LINES[2:3], tag="2"))
    resume_run(spark, site.store.path, incomplete_run.name)
    assert site.texts("processed", earlier_policy.stamp) == {"first copy"}
    assert site.texts("processed") == {"first copy", "newer edit"}


def test_raises_if_feed_is_overwritten_before_ingestion_completes(site, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_before_publishing(patch, "/reviews/")
        site.run(site.inputs(VALID_LINES[:1]))
    with pytest.raises(ValueError, match="unfinished run 1 have changed"):
        site.run(site.inputs(VALID_LINES[2:4]))


def test_rejects_feed_file_that_spark_treats_as_hidden(site):
    _, *other_paths = site.inputs()
    (site.folder / "_feed.jsonl").write_text(VALID_LINES[0])
    with pytest.raises(ValueError, match="would skip"):
        site.run([f"{site.folder}/_feed.jsonl", *other_paths])
    assert not (site.folder / "out").exists()


def test_any_rating_allowed_by_schema_is_stored_and_averaged(site):
    lines = [
        feed_line(1, review_id, "x", rating, "2024-05-01T0:0:0.0Z")
        for review_id, rating in [(1, 1e6), (2, 5)]
    ]
    site.run(site.inputs(lines, schema={"type": "object"}))
    assert json.loads(*site.published()["aggregates"])["averageRating"] == 500_002.5


def test_first_readme_command_runs(spark, site):
    repo_root = Path(__file__).parents[1]
    command_match = re.search(
        r"python -m platesift (run (?:.*\\\n)*.*)",
        (repo_root / "README.md").read_text(),
    )
    args = shlex.split(command_match[1].replace("\\\n", " "))
    base_dirs = {"examples": repo_root, "out": site.folder}
    main([str(base_dirs.get(arg.split("/")[0], Path()) / arg) for arg in args], spark)
    assert site.texts("discarded", "20240401_000000") == {
        "***** food, ***** staff",
        "Best noodles in town",
    }


def test_resubmitting_completed_run_is_idempotent(finished):
    files_before = snapshot_files(finished.folder / "out")
    finished.run()
    with pytest.raises(ValueError, match="other paths"):
        finished.run(finished.inputs(tag="2"), name=finished.store.runs.last().name)
    assert snapshot_files(finished.folder / "out") == files_before


def test_strict_policy_routes_each_review_to_one_output(site):
    site.run(policy=replace(POLICY, strict=True))
    assert site.texts("processed") == {"first copy", "newer edit", "on the cutoff"}
    assert len(site.published()["discarded"]) == 4
    assert [
        json.loads(line)["reviewCount"] for line in site.published()["aggregates"]
    ] == [2, 1]


def test_incremental_runs_match_full_run_and_remask_existing_reviews(site, finished):
    site.run(site.inputs(VALID_LINES[::2], words=[], tag="1"), Policy(utc(2024, 5, 31)))
    first_run_files = snapshot_files(site.folder / "out")
    second_run = site.run(site.inputs(VALID_LINES[1::2], tag="2"))
    assert second_run.run_id == 2
    assert site.published() == {
        **finished.published(),
        "valid": sorted(VALID_LINES[1::2]),
        "invalid": [],
    }
    assert first_run_files.items() <= snapshot_files(site.folder / "out").items()


def test_reingesting_same_files_leaves_results_unchanged(site, finished, monkeypatch):
    rescanned_files = []

    def spy_remasked(stored_df, words_df):
        rescanned_files.append(remasked(stored_df, words_df).inputFiles())
        return remasked(stored_df, words_df)

    site.run(policy=Policy(utc(2024, 5, 31)))
    monkeypatch.setattr("platesift.sources.store.remasked", spy_remasked)
    site.run()
    assert rescanned_files == [[]]
    assert site.published() == finished.published()
    assert site.store.reviews.read().count() == 2 * len(VALID_LINES)


def test_rejects_outputs_published_by_another_store(finished, tmp_path):
    with pytest.raises(ValueError, match="already published"):
        finished.run(store=str(tmp_path))


def test_null_rating_is_included_in_output(site):
    site.run(
        site.inputs(
            [feed_line(1, 1, "a\n\u2028é", None, "2024-05-01T0:0:0.0Z")], schema={}
        )
    )
    (record,) = map(json.loads, site.published()["processed"])
    assert (record["text"], record["rating"]) == ("a\n\u2028é", None)


def test_empty_feed_produces_empty_outputs(spark, site):
    run = site.run(site.inputs(lines=[], words=[]))
    assert run.outputs(spark).has(run.key)
    assert not any(site.published().values())


@pytest.mark.parametrize(
    "broken, error",
    [(0, AnalysisException), (1, FileNotFoundError), (2, AnalysisException)],
)
def test_missing_input_fails_before_any_write(site, broken, error):
    input_paths = site.inputs()
    input_paths[broken] += ".missing"
    with pytest.raises(error):
        site.run(input_paths)
    assert not (site.folder / "out").exists()


def test_invalid_schema_fails_before_any_write(site):
    with pytest.raises(SchemaError):
        site.run(site.inputs(schema={"type": "review"}))
    assert not (site.folder / "out").exists()


@pytest.mark.parametrize(
    "folder",
    "valid invalid store/reviews store/words store/current processed aggregates".split(),
)
def test_run_resumes_after_crash_at_any_step(
    spark, site, finished, monkeypatch, folder
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        fail_before_publishing(patch, f"/out/{folder}/")
        site.run()
    visible_files = [
        path
        for path in snapshot_files(site.folder / "out" / folder)
        if "/_" not in str(path)
    ]
    assert visible_files == []

    resume_run(spark, site.store.path)
    assert site.published() == finished.published()
    assert collect_rows(site.store.reviews.read()) == collect_rows(
        finished.store.reviews.read()
    )
    assert collect_rows(site.store.words.read()) == [(1, "scum", 1)]


def test_republish_with_new_reference_time_matches_fresh_run(spark, site, finished):
    old_policy = Policy(utc(2023, 5, 1))
    run = site.run(policy=old_policy)
    republish(run.outputs(spark), run.key, old_policy, POLICY)
    assert site.published() == {**finished.published(), "valid": [], "invalid": []}


def test_cli_run_compact_and_watch_commands(spark, site, finished):
    feed_path, schema_path, words_path = site.inputs(VALID_LINES[:5])
    output_dir = f"{site.folder}/out"
    common_args = [
        "--schema",
        schema_path,
        "--output",
        output_dir,
        "--aggregations",
        f"{output_dir}/aggregates",
    ]
    main(
        [
            "run",
            "--input",
            feed_path,
            "--inappropriate_words",
            words_path,
            *common_args,
        ],
        spark,
    )
    main(["compact", "--store", site.store.path], spark)

    landing_dir = site.folder / "landing"
    landing_dir.mkdir()
    (landing_dir / "rest.jsonl").write_text("\n".join(VALID_LINES[5:]))
    stream_args = ["--state", f"{site.folder}/state", "--now", "2024-06-01"]
    main(["watch", "--input", str(landing_dir), *common_args, *stream_args], spark)
    assert site.published() == {
        **finished.published(),
        "valid": sorted(VALID_LINES[5:]),
        "invalid": [],
    }
    with pytest.raises(ValueError, match="belongs to a stream"):
        resume_run(spark, site.store.path, site.store.runs.last().name)


def test_cli_reports_unknown_run_name(spark, site, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["resume", "--store", site.store.path, "--name", "unknown"], spark)
    assert "no run named unknown" in capsys.readouterr().err


def test_cli_runs_builtin_jobs(spark, small_tables, tmp_path):
    main(
        [
            "job",
            "latest_version",
            "--tables",
            small_tables,
            "--to",
            f"{tmp_path}/latest",
        ],
        spark,
    )
    expected_df = get_builtin_jobs()["latest_version"](spark, small_tables)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/latest")) == collect_rows(
        expected_df
    )
