"""DuckDB reference queries for the jobs in :mod:`platesift.plans.publishing`."""

from platesift.plans.common_sql import (
    IS_DISCARDED,
    IS_PROCESSED,
    REVIEW_COLUMNS_SQL,
    WITH,
    age,
    latest,
    moderated,
    summary_aggregates,
)

MASKED_TEXTS = f"{WITH} SELECT id, text FROM measured"

ROW_METRICS = f"""{WITH}
SELECT id, masks AS mask_count, words AS word_count, pct / 100 AS swear_word_ratio,
       length(text) AS review_length, {age()} AS age_days, outdated AS is_outdated
FROM measured"""

CURRENT_REVIEWS = f"""{WITH}
SELECT {REVIEW_COLUMNS_SQL}, pct / 100 AS swear_word_ratio, outdated AS is_outdated FROM current"""

PROCESSED_REVIEWS = (
    f"{WITH} SELECT {REVIEW_COLUMNS_SQL} FROM current WHERE {IS_PROCESSED}"
)

DISCARDED_REVIEWS = (
    f"{WITH} SELECT {REVIEW_COLUMNS_SQL} FROM current WHERE {IS_DISCARDED}"
)

RESTAURANT_SUMMARY = f"""{WITH}
SELECT restaurant_id, {summary_aggregates()} FROM current GROUP BY restaurant_id"""

STRICT_SUMMARY = f"""{WITH}
SELECT restaurant_id, {summary_aggregates()} FROM current WHERE NOT {IS_DISCARDED}
GROUP BY restaurant_id"""

SUMMARY_CHECKS = f"""
SELECT restaurant_id, failed_fields = '' AS is_valid, failed_fields
FROM (
    SELECT restaurant_id, concat_ws(',',
        if(restaurant_id > 0, NULL, 'restaurantId'),
        if(review_count > 0, NULL, 'reviewCount'),
        if(average_rating BETWEEN 1 AND 10, NULL, 'averageRating'),
        if(average_review_length >= 1, NULL, 'averageReviewLength'),
        if(age_oldest >= 0, NULL, 'reviewAge.oldest'),
        if(age_newest >= 0, NULL, 'reviewAge.newest'),
        if(age_average >= 0, NULL, 'reviewAge.average')) AS failed_fields
    FROM ({RESTAURANT_SUMMARY}))"""

SUMMARIES_BY_RUN = f"""{WITH},
    past AS (
        SELECT run_id AS run, started_at FROM feed_runs
        WHERE run_id <= (SELECT max(run_id) FROM reviews)),
    seen AS (FROM past JOIN stored ON run_id <= run),
    published AS ({moderated(latest("seen", "run,"), applies="e.run_id <= run")})
SELECT run AS run_id, restaurant_id, {summary_aggregates("started_at")}
FROM published GROUP BY run, restaurant_id"""
