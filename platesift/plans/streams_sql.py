"""DuckDB batch reference queries for the final results of :mod:`platesift.plans.streams` jobs."""

from platesift.plans.common_sql import (
    REVIEW_COLUMNS_SQL,
    ROUTE_COUNTS,
    WITH,
    mean_rating,
    moderated,
    summary_aggregates,
)

FINAL_RUN_METRICS = f"""{WITH}
SELECT restaurant_id, {summary_aggregates()}, {ROUTE_COUNTS} FROM after_feed GROUP BY restaurant_id"""

OUTCOMES_BY_RUN = f"""{WITH},
    first_reasons AS (
        SELECT line_id, arg_min(reason, list_position(
            ['malformed', 'missing_field', 'extra_field', 'wrong_type', 'out_of_range',
             'empty_text', 'bad_timestamp'], reason)) AS reason
        FROM reasons GROUP BY line_id)
SELECT run_id, coalesce(reason, 'valid') AS outcome, count(*) AS line_count
FROM review_lines LEFT JOIN first_reasons USING (line_id) GROUP BY ALL"""

NEW_VERSIONS = f"""{WITH}
SELECT line_id, {REVIEW_COLUMNS_SQL} FROM all_rows
QUALIFY line_id IS NOT NULL AND id = min(id) OVER (PARTITION BY restaurant_id, review_id, ts)"""

FIRST_OFFENCES = f"""{WITH}
SELECT restaurant_id, review_id, line_id, text, pct / 100 AS swear_word_ratio
FROM ({moderated("valid")}) WHERE offensive
QUALIFY line_id = min(line_id) OVER (PARTITION BY restaurant_id, review_id)"""

MASKS_BY_RESTAURANT = f"""{WITH}
SELECT restaurant_id, count(*) AS review_count, CAST(sum(masks) AS BIGINT) AS mask_count,
       count(*) FILTER (offensive) AS offensive_count
FROM ({moderated("latest", "all_words")}) GROUP BY restaurant_id"""

LATEST_WITH_ARRIVALS = f"""{WITH}
SELECT {REVIEW_COLUMNS_SQL}, id, arrivals
FROM latest JOIN (SELECT restaurant_id, review_id, count(*) AS arrivals FROM reviews GROUP BY ALL)
USING (restaurant_id, review_id)"""

RESTAURANT_RATINGS = f"""{WITH}
SELECT restaurant_id, count(*) AS review_count, {mean_rating()} AS average_rating
FROM latest GROUP BY restaurant_id"""

DAILY_ACTIVITY = f"""{WITH}
SELECT restaurant_id, CAST(ts AS DATE) AS published_on, count(*) AS version_count,
       avg(rating) AS average_rating
FROM versions GROUP BY ALL"""

LOW_RATING_BURSTS = f"""{WITH},
    low AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY restaurant_id ORDER BY ts) + INTERVAL 1 HOUR
                  AS follows_pause
        FROM stored WHERE rating <= 3)
SELECT restaurant_id, min(ts) AS first_published, max(ts) AS last_published,
       count(DISTINCT review_id) AS review_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY restaurant_id ORDER BY ts)
                AS burst
      FROM low)
GROUP BY restaurant_id, burst HAVING review_count >= 5"""
