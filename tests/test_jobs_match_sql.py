"""Tests that every job with an exact result matches its DuckDB reference query."""

import pytest

from platesift.plans import (
    corrections,
    corrections_sql,
    feeds,
    feeds_sql,
    history,
    history_sql,
    moderation,
    moderation_sql,
    publishing,
    publishing_sql,
    restaurants,
    restaurants_sql,
    runs,
    runs_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)
from tests.support import assert_same_rows, connect_duckdb

JOBS = [
    (runs.process_reviews, runs_sql.FIRST_RUN_METRICS),
    (runs.process_reviews_with_history, runs_sql.LATER_RUN_RECORDS),
    (runs.process_runs_in_sequence, runs_sql.COUNTS_BY_RUN),
    (runs.resume_interrupted_run, runs_sql.RESUMED_RUN_METRICS),
    (runs.write_run_outputs, runs_sql.FIRST_RUN_LINE_COUNTS),
    (feeds.validate_feed, feeds_sql.LINES_WITH_VALIDITY),
    (feeds.load_reviews, feeds_sql.LOADED_REVIEWS),
    (feeds.load_lexicon, feeds_sql.LOADED_WORDS),
    (feeds.rejection_reasons, feeds_sql.REJECTION_REASONS),
    (feeds.feed_quality_by_run, feeds_sql.QUALITY_BY_RUN),
    (feeds.feed_field_profile, feeds_sql.FIELD_PROFILE),
    (feeds.repair_quarantine, feeds_sql.REPAIRED_REVIEWS),
    (feeds.lost_reviews, feeds_sql.LOST_REVIEWS),
    (feeds.run_reconciliation, feeds_sql.LINE_OUTCOMES_BY_RUN),
    (publishing.mask_reviews, publishing_sql.MASKED_TEXTS),
    (publishing.review_measures, publishing_sql.ROW_METRICS),
    (publishing.current_reviews, publishing_sql.CURRENT_REVIEWS),
    (publishing.write_processed, publishing_sql.PROCESSED_REVIEWS),
    (publishing.write_discarded, publishing_sql.DISCARDED_REVIEWS),
    (publishing.restaurant_summary, publishing_sql.RESTAURANT_SUMMARY),
    (publishing.check_aggregates, publishing_sql.SUMMARY_CHECKS),
    (publishing.strict_restaurant_summary, publishing_sql.STRICT_SUMMARY),
    (publishing.backfill_run_summaries, publishing_sql.SUMMARIES_BY_RUN),
    (updates.upsert_current_reviews, updates_sql.MERGED_REVIEWS),
    (updates.merge_restaurant_summary, updates_sql.MERGED_SUMMARY),
    (updates.remask_after_lexicon_update, updates_sql.REMASKED_REVIEWS),
    (updates.processed_output_changes, updates_sql.PROCESSED_CHANGES),
    (updates.refresh_outdated_reviews, updates_sql.AGED_OUT_REVIEWS),
    (updates.live_store_views, updates_sql.VIEW_SNAPSHOTS),
    (corrections.erase_reviews, corrections_sql.RETAINED_AFTER_ERASURE),
    (corrections.unmask_after_entry_removal, corrections_sql.UNMASKED_REVIEWS),
    (corrections.roll_back_run, corrections_sql.EFFECTS_OF_WITHDRAWAL),
    (corrections.replay_quarantine, corrections_sql.REPLAYED_LINE_OUTCOMES),
    (history.reviews_as_of, history_sql.AS_OF_LOOKUP_RESULTS),
    (history.dedupe_versions, history_sql.DISTINCT_VERSIONS),
    (history.latest_version, history_sql.LATEST_VERSIONS),
    (history.review_version_history, history_sql.VERSION_TIMELINE),
    (history.compact_history, history_sql.COMPACTION_BY_MONTH),
    (history.classify_arrivals, history_sql.ARRIVAL_KINDS),
    (history.conflicting_duplicates, history_sql.CONFLICTING_DUPLICATES),
    (history.arrival_lateness, history_sql.ARRIVAL_LATENESS),
    (history.review_edit_effects, history_sql.EDIT_EFFECTS),
    (history.reposted_reviews, history_sql.REPOSTS),
    (moderation.discard_reasons, moderation_sql.VIOLATIONS_BY_RESTAURANT),
    (moderation.threshold_sweep, moderation_sql.LIMIT_SWEEP),
    (moderation.threshold_against_verdicts, moderation_sql.THRESHOLD_SCORES),
    (moderation.moderation_audit_sample, moderation_sql.AUDIT_SAMPLE),
    (moderation.lexicon_hit_counts, moderation_sql.HITS_BY_ENTRY),
    (moderation.masked_word_forms, moderation_sql.MASKED_FORMS),
    (moderation.typed_asterisk_discards, moderation_sql.ASTERISK_FALSE_POSITIVES),
    (moderation.lexicon_candidates, moderation_sql.CANDIDATE_WORDS),
    (moderation.evasive_spelling_chains, moderation_sql.SPELLING_CHAINS),
    (restaurants.top_restaurants, restaurants_sql.TOP_RATED),
    (restaurants.rating_distribution, restaurants_sql.RATING_HISTOGRAM),
    (restaurants.monthly_rating_trend, restaurants_sql.MONTHLY_TREND),
    (restaurants.moderation_rating_impact, restaurants_sql.MODERATION_IMPACT),
    (restaurants.newest_reviews_per_restaurant, restaurants_sql.LATEST_PROCESSED),
    (restaurants.moderation_rollup, restaurants_sql.ROLLUP_BY_PERIOD),
    (streams.stream_process_reviews, streams_sql.FINAL_RUN_METRICS),
    (streams.stream_validate_feed, streams_sql.OUTCOMES_BY_RUN),
    (streams.stream_new_versions, streams_sql.NEW_VERSIONS),
    (streams.stream_offensive_alerts, streams_sql.FIRST_OFFENCES),
    (streams.stream_lexicon_updates, streams_sql.MASKS_BY_RESTAURANT),
    (streams.stream_latest_version, streams_sql.LATEST_WITH_ARRIVALS),
    (streams.stream_restaurant_ratings, streams_sql.RESTAURANT_RATINGS),
    (streams.stream_daily_activity, streams_sql.DAILY_ACTIVITY),
    (streams.stream_review_bursts, streams_sql.LOW_RATING_BURSTS),
]

STEPS = [
    (steps.scan_lines, steps_sql.NUMBERED_LINES),
    (steps.arrival_order, steps_sql.NUMBERED_REVIEWS),
    (steps.check_wellformed, steps_sql.MALFORMED_LINES),
    (steps.check_required, steps_sql.LINES_MISSING_A_FIELD),
    (steps.check_no_extra_fields, steps_sql.LINES_WITH_AN_EXTRA_FIELD),
    (steps.check_types, steps_sql.LINES_WITH_A_WRONG_TYPE),
    (steps.check_ranges, steps_sql.LINES_OUT_OF_RANGE),
    (steps.check_min_length, steps_sql.LINES_WITH_EMPTY_TEXT),
    (steps.check_timestamp, steps_sql.LINES_WITH_A_BAD_TIME),
    (steps.validate_split, steps_sql.VALIDITY_BY_LINE),
    (steps.write_valid, steps_sql.VALID_LINES),
    (steps.write_invalid, steps_sql.INVALID_LINES),
    (steps.accumulate_reviews, steps_sql.CURRENT_AFTER_FEED),
    (steps.accumulate_lexicon, steps_sql.TEXTS_AFTER_NEW_WORDS),
    (steps.mask_words, publishing_sql.MASKED_TEXTS),
    (steps.mask_count, steps_sql.MASK_COUNTS),
    (steps.word_count, steps_sql.WORD_COUNTS),
    (steps.mask_ratio, steps_sql.MASK_RATIOS),
    (steps.review_length, steps_sql.MASKED_LENGTHS),
    (steps.flag_outdated, steps_sql.OUTDATED_FLAGS),
    (steps.review_age, steps_sql.AGES),
    (steps.filter_processed, publishing_sql.PROCESSED_REVIEWS),
    (steps.filter_discarded, publishing_sql.DISCARDED_REVIEWS),
    (steps.project_output, steps_sql.CURRENT_RECORDS),
    (steps.agg_review_count, steps_sql.REVIEW_COUNTS),
    (steps.agg_average_rating, steps_sql.MEAN_RATINGS),
    (steps.agg_average_length, steps_sql.MEAN_LENGTHS),
    (steps.agg_review_age, steps_sql.AGE_RANGES),
    (steps.write_aggregates, steps_sql.SUMMARY_RECORDS),
]

# Jobs that switch strategy when a group, a batch or the lexicon is very large.
ADAPTIVE_JOBS = (
    runs.process_runs_in_sequence,
    feeds.lost_reviews,
    feeds.run_reconciliation,
    publishing.backfill_run_summaries,
    updates.merge_restaurant_summary,
    updates.remask_after_lexicon_update,
    corrections.erase_reviews,
    history.reviews_as_of,
    history.review_version_history,
    history.compact_history,
    history.classify_arrivals,
    history.conflicting_duplicates,
    history.review_edit_effects,
    history.reposted_reviews,
    moderation.lexicon_hit_counts,
    moderation.evasive_spelling_chains,
    streams.stream_new_versions,
    streams.stream_restaurant_ratings,
    streams.stream_review_bursts,
)

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def parametrize_jobs(jobs):
    return pytest.mark.parametrize(
        "job, sql", jobs, ids=[job.__name__ for job, _ in jobs]
    )


def assert_job_matches_sql(spark, job, sql, tables):
    result_df = job(spark, tables)
    expected = connect_duckdb(tables).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


@parametrize_jobs(JOBS + STEPS)
def test_matches_sql_on_sample_tables(spark, small_tables, job, sql):
    assert_job_matches_sql(spark, job, sql, small_tables)


@parametrize_jobs(JOBS)
def test_matches_sql_on_edge_case_tables(spark, awkward_tables, job, sql):
    assert_job_matches_sql(spark, job, sql, awkward_tables)


@parametrize_jobs(JOBS)
def test_matches_sql_on_empty_tables(spark, empty_tables, job, sql):
    assert_job_matches_sql(spark, job, sql, empty_tables)


@parametrize_jobs([(job, sql) for job, sql in JOBS if job in ADAPTIVE_JOBS])
def test_matches_sql_with_large_input_strategies(
    spark, awkward_tables, tight_limits, job, sql
):
    assert_job_matches_sql(spark, job, sql, awkward_tables)
