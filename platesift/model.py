"""Keys, field names and table schemas shared across the library.

A *review* is keyed by restaurant and review id. A *version* is a review at one publication
timestamp, regardless of how that timestamp is formatted. An *arrival* is one stored row; ``id``
gives the arrival order.
"""

REVIEW_KEY = ("restaurant_id", "review_id")
VERSION_KEY = (*REVIEW_KEY, "published_ts")

# Maps a review's JSON fields to column names, in serialization order.
FEED_FIELDS = {
    "restaurantId": "restaurant_id",
    "reviewId": "review_id",
    "text": "text",
    "rating": "rating",
    "publishedAt": "published_at",
}
REVIEW_COLUMNS = tuple(FEED_FIELDS.values())

SUMMARY_METRICS = (
    "review_count",
    "average_rating",
    "average_review_length",
    "age_oldest",
    "age_newest",
    "age_average",
)

REVIEW_DDL = "restaurant_id bigint, review_id bigint, text string, rating double, published_at string"
HISTORY_DDL = f"id bigint, {REVIEW_DDL}, run_id bigint"
WORD_DDL = "id bigint, word string, run_id bigint"
LINE_DDL = "line_id bigint, run_id bigint, line string"
