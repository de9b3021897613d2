"""Report tests using synthetic edge case reviews and manually calculated expected results."""

from datetime import date

import pytest

from platesift.plans import feeds, history, moderation, restaurants, updates
from tests.support import assert_same_rows, feed_line, collect_rows, utc, write_tables


def day(date_str, time_str="00:00:00.0"):
    return f"{date_str}T{time_str}Z"


TEXT_8_OF_41_FLAGGED = "gronx " * 8 + "ok " * 32 + "ok"
TEXT_8_OF_42_FLAGGED = TEXT_8_OF_41_FLAGGED + " ok"
JUDGED = utc(2023, 7, 1)
REJUDGED = utc(2023, 7, 2)

TABLES = {
    "feed_runs": [(1, utc(2023, 6, 1)), (2, utc(2024, 2, 1))],
    "inappropriate_words": [
        (1, "gronx", 1),
        (2, "gronxy", 1),
        (3, "bad egg", 1),
        (4, "unused", 2),
        (5, "GRONX", 2),
    ],
    "reviews": [
        (1, 1, 1, "Gronxy", 2.0, day("2023-01-10"), 1),
        (2, 1, 1, "fine", 8.0, day("2023-05-31"), 1),
        (3, 1, 1, "Fine", None, "2023-5-31t0:0:0.00z", 1),
        (4, 1, 2, TEXT_8_OF_41_FLAGGED, 1.0, day("2023-04-01"), 1),
        (5, 1, 3, "a Bad Eggs day", 4.5, day("2022-05-15"), 1),
        (6, 2, 1, "***** wow", None, day("2023-06-02", "12:00:00.0"), 1),
        (7, 1, 1, "meh", 5.0, day("2023-03-01"), 2),
        (8, 2, 2, TEXT_8_OF_42_FLAGGED, 7.0, day("2023-03-31", "23:59:59.999999"), 2),
        (9, 3, 1, "good", 4.5, day("2023-06-01"), 2),
    ],
    "review_verdicts": [
        (4, True, JUDGED),
        (4, False, JUDGED),
        (8, True, JUDGED),
        (8, False, REJUDGED),
        (1, True, JUDGED),
        (2, None, JUDGED),
        (9, True, JUDGED),
    ],
    "word_lines": [(1, 3, " ok ")],
    "review_lines": [
        (1, 3, feed_line(1, 1, "copy", 3, day("2023-05-31"))),
        (2, 3, ""),
        (3, 3, feed_line(9, 9, "too high", 11, day("2024-03-01"))),
        (4, 3, feed_line(1, 3, "sorry", 6, day("2024-03-01"))),
        (5, 4, feed_line(9, 9, "", 0, day("2024-03-01"))),
        (6, 4, feed_line(2, 2, "stale", 5, day("2020-01-01"))),
        (7, 4, feed_line(2, 1, "***** wow", 9, day("2024-03-01"))),
        (8, 4, feed_line(4, 1, "gronx", 1, day("2020-01-01"))),
        (9, 4, feed_line(3, 1, "too low", 0, day("2024-03-01"))),
    ],
    "review_lookups": [
        (1, 1, 1, utc(2023, 1, 9)),
        (2, 1, 1, utc(2023, 2, 28, 23, 59, 59, 999_999)),
        (3, 1, 1, utc(2023, 3, 1)),
        (4, 1, 1, utc(2030, 1, 1)),
        (5, 1, 1, None),
        (6, 7, 7, utc(2030, 1, 1)),
    ],
}

# Each case is (job, row filter, selected columns, expected rows).
REPORT_CASES = [
    (
        history.classify_arrivals,
        "id IN (1, 2, 3, 4, 7)",
        "*",
        [
            (1, 1, "new"),
            (2, 2, "edit"),
            (3, 3, "resent"),
            (4, 1, "new"),
            (7, 4, "stale"),
        ],
    ),
    (history.conflicting_duplicates, "true", "*", [(2, 1, 1, 2, 2, 2)]),
    (
        history.arrival_lateness,
        "true",
        "*",
        [(1, 5, 1, 0, 382, 117.0), (2, 3, 0, 3, 337, 296.0)],
    ),
    (history.review_edit_effects, "true", "*", [(1, 1, 3, 2.0, 8.0, True, 1.0, 0.0)]),
    (
        history.reviews_as_of,
        "true",
        "lookup_id version_no text",
        [
            (2, 1, "Gronxy"),
            (3, 2, "meh"),
            (4, 3, "fine"),
            *((n, None, None) for n in (1, 5, 6)),
        ],
    ),
    (
        moderation.discard_reasons,
        "true",
        "*",
        [(1, 1, 1, 0, 1), (2, 0, 1, 1, 0), (3, 1, 0, 0, 0)],
    ),
    (
        moderation.threshold_sweep,
        "(threshold_pct, age_limit_years) IN ((15, 1), (20, 1), (25, 2), (50, 1))",
        "*",
        [(15, 1, 4, 4, 1), (20, 1, 5, 4, 1), (25, 2, 6, 2, 0), (50, 1, 6, 3, 1)],
    ),
    (
        moderation.threshold_against_verdicts,
        "threshold_pct BETWEEN 19 AND 21",
        "*",
        [
            (19, 2, 1, 1, 0, 2 / 3, 2 / 3),
            (20, 2, 0, 1, 1, 1.0, 2 / 3),
            (21, 1, 0, 2, 1, 1.0, 1 / 3),
        ],
    ),
    (
        moderation.moderation_audit_sample,
        "restaurant_id < 3",
        "restaurant_id review_id stratum stratum_size",
        [
            (1, 1, "clean", 2),
            (1, 2, "offensive", 2),
            (1, 3, "both", 1),
            (2, 1, "offensive", 2),
            (2, 2, "outdated", 1),
        ],
    ),
    (
        moderation.lexicon_hit_counts,
        "true",
        "id match_count review_count restaurant_count",
        [(1, 16, 2, 2), (2, 0, 0, 0), (3, 1, 1, 1), (4, 0, 0, 0), (5, 0, 0, 0)],
    ),
    (
        moderation.masked_word_forms,
        "true",
        "*",
        [("bad eggs", 1, 1, 4.5), ("gronx", 16, 2, 4.0)],
    ),
    (moderation.typed_asterisk_discards, "true", "*", [(2, 1, "***** wow", None, 0.5)]),
    (
        restaurants.rating_distribution,
        "restaurant_id < 3",
        "restaurant_id band band_share cumulative_share",
        [
            (1, 1, 1 / 3, 1 / 3),
            (1, 4, 1 / 3, 2 / 3),
            (1, 8, 1 / 3, 1.0),
            (2, 7, 1.0, 1.0),
        ],
    ),
    (
        restaurants.monthly_rating_trend,
        "restaurant_id < 3",
        "*",
        [
            (1, date(2022, 5, 1), 1, 4.5, 1, 4.5),
            (1, date(2023, 4, 1), 1, 1.0, 2, 2.75),
            (1, date(2023, 5, 1), 1, 8.0, 2, 4.5),
            (2, date(2023, 3, 1), 1, 7.0, 1, 7.0),
            (2, date(2023, 6, 1), 1, None, 2, 7.0),
        ],
    ),
    (
        restaurants.moderation_rating_impact,
        "true",
        "*",
        [(1, 4.5, 8.0, 2, 1), (2, 7.0, None, 1, None), (3, 4.5, 4.5, 2, 2)],
    ),
    (
        restaurants.newest_reviews_per_restaurant,
        "true",
        "restaurant_id review_id place",
        [(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 2, 2), (3, 1, 1)],
    ),
    (
        restaurants.moderation_rollup,
        "time_span IN ('2022', '2023-06', '2023', 'all')",
        "*",
        [
            ("2022", 1, 1, 1, 4.5),
            ("2023", 5, 3, 2, 5.125),
            ("2023-06", 2, 2, 1, 4.5),
            ("all", 6, 3, 3, 5.0),
        ],
    ),
    (
        feeds.feed_quality_by_run,
        "reason IN ('any', 'empty_text')",
        "*",
        [
            (3, "any", 2, 0.5, None),
            (3, "empty_text", 0, 0.0, None),
            (4, "any", 2, 0.4, 0.5),
            (4, "empty_text", 1, 0.2, 0.0),
        ],
    ),
    (feeds.lost_reviews, "true", "*", [(9, 9, 2, 5)]),
    (
        feeds.run_reconciliation,
        "true",
        "*",
        [
            (3, "duplicate", 1),
            (3, "invalid", 2),
            (3, "processed_only", 1),
            (4, "discarded_only", 1),
            (4, "invalid", 2),
            (4, "processed_and_discarded", 1),
            (4, "superseded", 1),
        ],
    ),
    (
        updates.processed_output_changes,
        "true",
        "restaurant_id review_id rating change_type",
        [
            (1, 2, 1.0, "changed"),
            (1, 3, 6.0, "added"),
            (2, 1, 9.0, "changed"),
            (2, 2, 7.0, "removed"),
        ],
    ),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


def create_review_tables(base_dir, rows):
    """Write one review per (restaurant_id, text, rating, timestamp) and a one-entry word list."""
    reviews = [
        (n, restaurant_id, n, *fields, 1)
        for n, (restaurant_id, *fields) in enumerate(rows, 1)
    ]
    return write_tables(
        base_dir, reviews=reviews, inappropriate_words=[(1, "gronx", 1)]
    )


@pytest.mark.parametrize(
    "job, rows, columns, expected",
    REPORT_CASES,
    ids=[job.__name__ for job, *_ in REPORT_CASES],
)
def test_report_returns_expected_rows(spark, tables, job, rows, columns, expected):
    assert_same_rows(job(spark, tables).filter(rows).select(columns.split()), expected)


def test_reviews_as_of_returns_point_in_time_snapshot(spark, tables):
    snapshot_df = history.reviews_as_of(spark, tables, utc(2023, 3, 1))
    assert collect_rows(snapshot_df.select("review_id", "text")) == [
        (1, "meh"),
        (3, "a Bad Eggs day"),
    ]


def test_repost_window_is_24_hours_inclusive(spark, tmp_path):
    timestamps = [
        day("2024-01-01"),
        day("2024-01-02"),
        day("2024-01-03", "00:00:00.000001"),
    ]
    rows = [(1, "same", None, timestamp) for timestamp in timestamps]
    rows += [
        (1, "Same", None, timestamps[0]),
        (1, "same", 5.0, timestamps[0]),
        (2, "same", None, timestamps[0]),
    ]
    assert collect_rows(
        history.reposted_reviews(spark, create_review_tables(tmp_path, rows))
    ) == [(1, 2, 1)]


def test_lexicon_candidates_require_five_flagged_reviews_and_min_lift_of_three(
    spark, tmp_path
):
    texts = (
        ["gronx vile grim rare"] * 4
        + ["gronx VILE vile grim", "gronx", "grim"]
        + ["fine"] * 11
    )
    tables = create_review_tables(
        tmp_path, [(1, text, 5.0, day("2024-01-01")) for text in texts]
    )
    assert collect_rows(moderation.lexicon_candidates(spark, tables)) == [
        ("vile", 5, 5, 3.0)
    ]


def test_spelling_chains_exclude_short_words(spark, tmp_path):
    texts = ["Gr0nx gr0nx", "gr0nx gr00nx", "gr00nks", "grnx grnxy"]
    tables = create_review_tables(
        tmp_path, [(1, text, 5.0, day("2024-01-01")) for text in texts]
    )
    assert collect_rows(moderation.evasive_spelling_chains(spark, tables)) == [
        ("gr00nx", "gronx", 2, 1),
        ("gr0nx", "gronx", 1, 2),
    ]


def test_top_restaurants_tie_on_rounded_average_and_require_ten_ratings(
    spark, tmp_path
):
    ratings = {1: [7.0] * 9 + [7.05], 2: [7.01] * 11, 3: [10.0] * 9 + [None]}
    rows = [
        (restaurant_id, "x", rating, day("2024-01-01"))
        for restaurant_id in ratings
        for rating in ratings[restaurant_id]
    ]
    assert collect_rows(
        restaurants.top_restaurants(spark, create_review_tables(tmp_path, rows))
    ) == [
        (1, 2, 10, 7.01),
        (2, 1, 11, 7.01),
    ]
