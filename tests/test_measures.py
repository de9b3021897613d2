"""Edge case tests for ratios, review ages, average ratings and the moderation policy."""

from datetime import datetime, timedelta, timezone

import pytest

from platesift.operators.moderation import current_reviews, compute_row_metrics
from platesift.operators.summaries import summarise_restaurants
from platesift.policy import Policy
from tests.support import create_history_df, collect_rows, utc, word_list

POLICY = Policy(utc(2024, 4, 1))
RECENT_TIMESTAMP = "2024-01-01T00:00:00.0Z"


def collect_measures(spark, reviews, *columns):
    metrics_df = compute_row_metrics(
        create_history_df(spark, *reviews), word_list(spark), POLICY
    )
    return [row[1:] for row in collect_rows(metrics_df.select("id", *columns))]


def test_computes_mask_count_word_count_and_ratio(spark):
    expected = {
        " ": (0, 2, 0.0),
        "*" * 9: (1, 1, 1.0),
        "**********\t*****\n\xa0": (3, 1, 3.0),
        "*****  a": (1, 3, 0.33),
        "***** " * 8 + "a " * 32 + "a": (8, 41, 0.2),
        "***** " * 29 + "a " * 170 + "a": (29, 200, 0.15),
    }
    reviews = [(1, 1, text, 5.0, RECENT_TIMESTAMP) for text in expected]
    actual = collect_measures(
        spark, reviews, "mask_count", "word_count", "swear_word_ratio"
    )
    assert actual == list(expected.values())


def test_age_in_days_truncates_toward_zero(spark):
    expected = {
        "2024-03-31T23:00:00.0Z": (0, False),
        "2024-04-01T05:00:00.0Z": (0, False),
        "2024-04-02T12:00:00.0Z": (-1, False),
        "2023-4-1t0:0:0.0z": (366, False),
        "2023-03-31T23:59:59.999999Z": (366, True),
    }
    reviews = [(1, 1, "text", 5.0, timestamp) for timestamp in expected]
    assert collect_measures(spark, reviews, "age_days", "is_outdated") == list(
        expected.values()
    )


def test_average_ratings_are_exact_and_round_half_up(spark):
    ratings_by_restaurant = {
        1: [1.005],
        2: [8.34, 8.35, None],
        3: [None],
        4: [1.0049999999999997],
        5: [-1.005],
    }
    reviews = [
        (restaurant_id, review_id, "text", rating, RECENT_TIMESTAMP)
        for restaurant_id, ratings in ratings_by_restaurant.items()
        for review_id, rating in enumerate(ratings)
    ]
    current_df = current_reviews(create_history_df(spark, *reviews), word_list(spark))
    averages_df = summarise_restaurants(current_df, POLICY).select(
        "restaurant_id", "average_rating"
    )
    assert collect_rows(averages_df) == [
        (1, 1.01),
        (2, 8.35),
        (3, None),
        (4, 1.0),
        (5, -1.01),
    ]


@pytest.mark.parametrize(
    "now, years, cutoff",
    [
        (utc(2024, 4, 1, 12, 30, 5, 999_999), 1, utc(2023, 4, 1, 12, 30, 5)),
        (utc(2024, 2, 29, 22), 1, utc(2023, 3, 1, 22)),
        (utc(2024, 2, 29, 22), 4, utc(2020, 2, 29, 22)),
        (
            datetime(2024, 3, 1, 1, tzinfo=timezone(timedelta(hours=2))),
            1,
            utc(2023, 3, 1, 23),
        ),
    ],
)
def test_cutoff(now, years, cutoff):
    assert Policy(now, max_age_years=years).cutoff == cutoff


def test_policy_rejects_naive_datetime():
    with pytest.raises(ValueError):
        Policy(datetime(2024, 4, 1))
