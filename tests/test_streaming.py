"""Streaming results do not depend on batch sizes, nor on failures in the middle of a batch."""

import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from platesift.operators.bursts import changed_stretches
from platesift.operators.periods import Periods
from platesift.operators.versions import with_published_ts
from platesift.plans import steps_sql, streams, streams_sql
from platesift.streaming.job import StreamJob
from platesift.streaming.reviews import (
    DailyActivitySink,
    LatestReviewSink,
    RestaurantRatings,
    ReviewBurstSink,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    fail_before_publishing,
    create_df,
    create_history_df,
    read_part_lines,
    collect_rows,
    utc,
)

# Each job, and the last thing that it writes in a micro-batch.
JOBS = [
    (streams.stream_process_reviews, streams_sql.FINAL_RUN_METRICS, "/aggregations/"),
    (streams.stream_validate_feed, streams_sql.OUTCOMES_BY_RUN, "/invalid/"),
    (streams.stream_new_versions, streams_sql.NEW_VERSIONS, "/versions/"),
    (streams.stream_offensive_alerts, streams_sql.FIRST_OFFENCES, "/alerts/"),
    (streams.stream_lexicon_updates, streams_sql.MASKS_BY_RESTAURANT, "/current/"),
    (streams.stream_latest_version, streams_sql.LATEST_WITH_ARRIVALS, "/latest/"),
    (streams.stream_restaurant_ratings, streams_sql.RESTAURANT_RATINGS, "/held/"),
    (streams.stream_daily_activity, streams_sql.DAILY_ACTIVITY, "/totals/"),
    (streams.stream_review_bursts, streams_sql.LOW_RATING_BURSTS, "/bursts/"),
]


@pytest.mark.parametrize(
    "job, sql, last_write", JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_a_job_that_is_stopped_and_called_again_gives_the_unbroken_result(
    spark, awkward_tables, tmp_path, monkeypatch, job, sql, last_write
):
    """The first of two deliveries fails after all its writes, the other before its last one."""
    start = StreamJob.start
    batches = []

    def start_with_faults(stream_job, stream, every=None):
        def apply(batch, label):
            batches.append(label)
            with monkeypatch.context() as patch:
                if len(batches) == 3:
                    fail_before_publishing(patch, last_write, OSError)
                type(stream_job).apply(stream_job, batch, label)
            if len(batches) == 1:
                raise OSError(label)

        stream_job.apply = apply
        return start(stream_job, stream, every)

    monkeypatch.setattr(StreamJob, "start", start_with_faults)
    monkeypatch.setattr("platesift.streaming.replay.DELIVERIES", 2)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="OSError"):
            job(spark, awkward_tables, workspace=str(tmp_path))
    result = job(spark, awkward_tables, workspace=str(tmp_path))
    assert_same_rows(result, connect_duckdb(awkward_tables).sql(sql).fetchall())
    assert [int(label[-8:]) for label in batches] == [0, 0, 1, 1]


def run_micro_batch(job, rows):
    """Land rows for a job, let it catch up, and return the progress of that micro-batch."""
    rows.write.mode("append").parquet(f"{job.path}/landing")
    query = job.start(
        job.spark.readStream.schema(rows.schema).parquet(f"{job.path}/landing")
    )
    query.awaitTermination()
    return query.lastProgress


def test_a_small_batch_touches_only_its_own_keys_and_the_state_holds_no_text(
    spark, tmp_path
):
    job = LatestReviewSink(spark, str(tmp_path))

    def deliver(count, year):
        reviews = [
            (1, n, f"text of {year}", 5.0, f"{year}-01-01T00:00:00.0Z")
            for n in range(count)
        ]
        (state,) = run_micro_batch(
            job, create_history_df(spark, *reviews, first_id=1_000 * year)
        ).stateOperators
        return state.numRowsTotal, state.numRowsUpdated

    assert [deliver(500, 2023), deliver(2, 2024)] == [(500, 500), (500, 2)]
    state = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert "string" not in state.schema.simpleString()
    edited = job.versions().filter("arrivals = 2")
    assert collect_rows(edited.select("text")) == [("text of 2024",)] * 2


def test_streamed_lines_are_written_verbatim(spark, awkward_tables, tmp_path):
    streams.stream_validate_feed(spark, awkward_tables, str(tmp_path))
    for side, sql in [
        ("valid", steps_sql.VALID_LINES),
        ("invalid", steps_sql.INVALID_LINES),
    ]:
        expected = [
            line for (line,) in connect_duckdb(awkward_tables).sql(sql).fetchall()
        ]
        assert sorted(read_part_lines(tmp_path / side)) == sorted(expected)


def test_only_changed_restaurants_are_published(spark, tmp_path):
    early = "2024-01-01T00:00:00.0Z"
    late = "2024-01-02T00:00:00.0Z"
    job = RestaurantRatings(spark, str(tmp_path))
    run_micro_batch(
        job, create_history_df(spark, (1, 1, "a", 8.0, early), (2, 1, "b", 6.0, late))
    )
    version = job.table.version()
    run_micro_batch(
        job,
        create_history_df(
            spark, (1, 1, "a", None, late), (2, 1, "b", 1.0, early), first_id=3
        ),
    )
    assert collect_rows(job.ratings(since=version)) == [(1, 1, None)]
    assert collect_rows(job.ratings()) == [(1, 1, None), (2, 1, 6.0)]


def test_a_huge_rating_can_be_withdrawn_without_a_trace(spark, tmp_path):
    early = "2024-01-01T00:00:00.0Z"
    late = "2024-01-02T00:00:00.0Z"
    job = RestaurantRatings(spark, str(tmp_path))
    run_micro_batch(
        job,
        create_history_df(spark, (1, 1, "a", 1e308, early), (1, 2, "b", 7.1, early)),
    )
    assert collect_rows(job.ratings()) == [(1, 2, 5e307)]
    run_micro_batch(job, create_history_df(spark, (1, 1, "a", 7.11, late), first_id=3))
    assert collect_rows(job.ratings()) == [(1, 2, 7.11)]


def test_only_edits_read_held_ratings_and_only_where_their_reviews_began(
    spark, tmp_path, capsys
):
    def scans_for(numbers, rating, year):
        reviews = [(1, n, "fine", rating, f"{year}-01-01T00:00:00.0Z") for n in numbers]
        run_micro_batch(
            job, create_history_df(session, *reviews, first_id=1_000 * (year - 2020))
        )
        return re.findall("PushedFilters: .*first_id.*", capsys.readouterr().out)

    def explained(edits):
        replaced = RestaurantRatings._replaced(job, edits)
        replaced.explain("formatted")
        return replaced

    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    job = RestaurantRatings(session, str(tmp_path))
    job._replaced = explained
    scans_for(range(600), 2.0, 2021)
    assert scans_for(range(600, 1_000), 2.0, 2022) == []
    scans = scans_for(range(100, 300), 7.0, 2023)
    stretch = "GreaterThanOrEqual(first_id,1100), LessThanOrEqual(first_id,1299)"
    assert scans and all(stretch in scan for scan in scans)
    assert collect_rows(job.ratings()) == [(1, 1_000, 3.0)]


def test_a_late_row_joins_two_bursts(spark, tmp_path):
    def low(review, time):
        return (1, review, "poor", 3.0, f"2024-01-01T{time}Z")

    def bursts():
        return [
            (f"{a:%H:%M}", f"{b:%H:%M}", n)
            for _, a, b, n in collect_rows(job.table.read())
        ]

    job = ReviewBurstSink(spark, str(tmp_path), min_reviews=2)
    apart = [
        low(1, "9:50:0.0"),
        low(2, "10:10:0.0"),
        low(2, "12:10:0.0"),
        low(3, "12:20:0.0"),
    ]
    job.apply(create_history_df(spark, *apart, low(4, "13:20:0.000001")), "first")
    assert bursts() == [("09:50", "10:10", 2), ("12:10", "12:20", 2)]
    job.apply(create_history_df(spark, low(1, "11:10:0.0")), "second")
    assert bursts() == [("09:50", "12:20", 3)]


def test_periods_hold_every_value_and_leave_out_the_widest_gaps(spark, monkeypatch):
    monkeypatch.setattr("platesift.operators.periods.MOST_RANGES", 3)
    days = create_df(
        spark, [(day,) for day in (-40, 1, 2, 2, 5, None, 90, 93)], "day bigint"
    )
    assert Periods.of(days, F.col("day")).ranges == ((-40, -40), (1, 5), (90, 93))
    assert Periods.of(days.limit(0), F.col("day")).ranges == ()


def test_ranges_around_arrivals_hold_the_least_and_the_greatest_id(spark):
    ids = [-(2**63), -1, 0, 7, 2**63 - 1]
    arrivals = create_df(spark, [(number,) for number in ids], "id bigint")
    stretches = Periods.around(arrivals, F.col("id"))
    others = create_df(spark, [(-(2**62),), (2**62,)], "id bigint")
    assert collect_rows(
        arrivals.union(others).filter(stretches.hold("id"))
    ) == collect_rows(arrivals)
    assert Periods.around(arrivals.limit(0), F.col("id")).ranges == ()


def test_a_batch_reads_only_nearby_hours_and_follows_a_long_burst(
    spark, tmp_path, monkeypatch
):
    def low(hour):
        moment = utc(2023, 1, 1) + timedelta(hours=hour)
        return (1, hour, "poor", 1.0, f"{moment:%Y-%m-%dT%H:%M:%S}.0Z")

    def counting(sightings, news):
        read.append(sightings.count())
        return changed_stretches(sightings, news)

    job = ReviewBurstSink(spark, str(tmp_path))
    read = []
    job.apply(
        create_history_df(spark, *map(low, [*range(10), *range(5_000, 5_100)])), "first"
    )
    monkeypatch.setattr("platesift.streaming.reviews.changed_stretches", counting)
    job.apply(create_history_df(spark, low(5_100)), "second")
    assert read == [49, 101]
    assert [count for *_, count in collect_rows(job.table.read())] == [10, 101]


def test_a_batch_of_many_restaurants_hands_its_days_to_the_reader(
    spark, tmp_path, capsys
):
    def deliver(day):
        reviews = [
            (n, 1, "fine", 5.0, f"2024-01-{day}T00:00:00.0Z") for n in range(300)
        ]
        winners = with_published_ts(create_history_df(session, *reviews))
        job.record(winners, winners, f"day{day}")

    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    job = DailyActivitySink(session, str(tmp_path))
    deliver(11)
    deliver(12)
    job.table.upsert = lambda rows, label: rows.explain("formatted")
    deliver(13)
    scans = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert scans and all(
        "GreaterThanOrEqual(published_on,2024-01-13)" in scan for scan in scans
    )
