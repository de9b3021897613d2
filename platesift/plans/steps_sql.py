"""DuckDB reference queries for the jobs in :mod:`platesift.plans.steps`."""

from platesift.plans.common_sql import REVIEW_COLUMNS_SQL, WITH, moderated
from platesift.plans.publishing_sql import RESTAURANT_SUMMARY, ROW_METRICS

NUMBERED_LINES = (
    "SELECT row_number() OVER (ORDER BY line_id) AS position, line FROM review_lines"
)

NUMBERED_REVIEWS = f"""{WITH}
SELECT row_number() OVER (ORDER BY line_id) AS position, restaurant_id, review_id, published_at
FROM valid"""

_REJECTED = (
    f"{WITH} SELECT line_id, line FROM review_lines JOIN reasons USING (line_id)"
)

MALFORMED_LINES = f"{_REJECTED} WHERE reason = 'malformed'"
LINES_MISSING_A_FIELD = f"{_REJECTED} WHERE reason = 'missing_field'"
LINES_WITH_AN_EXTRA_FIELD = f"{_REJECTED} WHERE reason = 'extra_field'"
LINES_WITH_A_WRONG_TYPE = f"{_REJECTED} WHERE reason = 'wrong_type'"
LINES_OUT_OF_RANGE = f"{_REJECTED} WHERE reason = 'out_of_range'"
LINES_WITH_EMPTY_TEXT = f"{_REJECTED} WHERE reason = 'empty_text'"
LINES_WITH_A_BAD_TIME = f"{_REJECTED} WHERE reason = 'bad_timestamp'"

VALIDITY_BY_LINE = f"{WITH} SELECT line_id, is_valid FROM checked"
VALID_LINES = f"{WITH} SELECT line FROM checked WHERE is_valid"
INVALID_LINES = f"{WITH} SELECT line FROM checked WHERE NOT is_valid"

CURRENT_AFTER_FEED = f"""{WITH}
SELECT {REVIEW_COLUMNS_SQL}, pct / 100 AS swear_word_ratio, outdated AS is_outdated FROM after_feed"""

TEXTS_AFTER_NEW_WORDS = (
    f"{WITH} SELECT id, text FROM ({moderated('stored', 'all_words')})"
)

MASK_COUNTS = f"SELECT id, mask_count FROM ({ROW_METRICS})"
WORD_COUNTS = f"SELECT id, word_count FROM ({ROW_METRICS})"
MASK_RATIOS = f"SELECT id, swear_word_ratio FROM ({ROW_METRICS})"
MASKED_LENGTHS = f"SELECT id, review_length FROM ({ROW_METRICS})"
OUTDATED_FLAGS = f"SELECT id, is_outdated FROM ({ROW_METRICS})"
AGES = f"SELECT id, age_days FROM ({ROW_METRICS})"

CURRENT_RECORDS = f"""{WITH}
SELECT restaurant_id AS restaurantId, review_id AS reviewId, text, rating,
       published_at AS publishedAt
FROM current"""

REVIEW_COUNTS = f"SELECT restaurant_id, review_count FROM ({RESTAURANT_SUMMARY})"
MEAN_RATINGS = f"SELECT restaurant_id, average_rating FROM ({RESTAURANT_SUMMARY})"
MEAN_LENGTHS = (
    f"SELECT restaurant_id, average_review_length FROM ({RESTAURANT_SUMMARY})"
)
AGE_RANGES = f"""
SELECT restaurant_id, age_oldest, age_newest, age_average FROM ({RESTAURANT_SUMMARY})"""

SUMMARY_RECORDS = f"""
SELECT restaurant_id AS restaurantId, review_count AS reviewCount, average_rating AS averageRating,
       average_review_length AS averageReviewLength,
       age_oldest AS oldest, age_newest AS newest, age_average AS average
FROM ({RESTAURANT_SUMMARY})"""
