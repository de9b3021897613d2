"""DuckDB reference queries for the jobs in :mod:`platesift.plans.feeds`."""

from platesift.plans.common_sql import REVIEW_COLUMNS_SQL, WITH, is_feed_time

LINES_WITH_VALIDITY = f"{WITH} SELECT line, is_valid FROM checked"

LOADED_REVIEWS = f"{WITH} SELECT id, {REVIEW_COLUMNS_SQL}, run_id FROM all_rows"

LOADED_WORDS = f"{WITH} SELECT id, word, run_id FROM all_words"

REJECTION_REASONS = f"{WITH} SELECT line_id, reason FROM reasons"

QUALITY_BY_RUN = f"""{WITH},
    failures AS (FROM reasons UNION SELECT line_id, 'any' FROM reasons),
    names AS (SELECT unnest(['malformed', 'missing_field', 'extra_field', 'wrong_type',
                             'out_of_range', 'empty_text', 'bad_timestamp', 'any']) AS reason)
SELECT run_id, reason, count(failures.line_id) AS failed_lines,
       failed_lines / count(*) AS failed_share,
       lag(failed_share) OVER (PARTITION BY reason ORDER BY run_id) AS previous_share
FROM (FROM review_lines, names) LEFT JOIN failures USING (line_id, reason)
GROUP BY run_id, reason"""

FIELD_PROFILE = f"""{WITH}
SELECT run_id, key AS field_name, json_type, count(*) AS line_count, min(line_id) AS first_line_id
FROM fields GROUP BY ALL"""

_OTHER_TIME_FORMS = (
    r"'\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00)))?'"
)

REPAIRED_REVIEWS = rf"""{WITH},
    repairs AS (
        SELECT *,
               CASE WHEN regexp_full_match(string, '\d+(\.\d+)?') THEN string END AS digits,
               CASE WHEN {is_feed_time("string")} THEN string
                    WHEN regexp_full_match(string, {_OTHER_TIME_FORMS}) AND string >= '0001'
                    THEN strftime(
                        make_timestamp(epoch_us(try_cast(
                            if(length(string) = 10, string || 'T00:00:00Z', string)
                            AS TIMESTAMPTZ))),
                        '%Y-%m-%dT%H:%M:%S.%fZ') END AS time,
               coalesce(whole, try_cast(regexp_extract(digits, '^(\d+)(\.0+)?$', 1) AS BIGINT))
                   AS id
        FROM fields SEMI JOIN reasons USING (line_id))
FROM (
    SELECT line_id,
           max(id) FILTER (key = 'restaurantId') AS restaurant_id,
           max(id) FILTER (key = 'reviewId') AS review_id,
           max(string) FILTER (key = 'text') AS text,
           max(coalesce(number, CAST(digits AS DOUBLE))) FILTER (key = 'rating') AS rating,
           max(time) FILTER (key = 'publishedAt') AS published_at
    FROM repairs GROUP BY line_id)
WHERE restaurant_id > 0 AND review_id > 0 AND text <> '' AND rating BETWEEN 1 AND 10
  AND {is_feed_time("published_at")}"""

LOST_REVIEWS = f"""{WITH}
SELECT restaurant_id, review_id, count(*) AS rejected_lines, max(line_id) AS last_line_id
FROM typed ANTI JOIN all_rows USING (restaurant_id, review_id)
WHERE restaurant_id > 0 AND review_id > 0
GROUP BY ALL"""

LINE_OUTCOMES_BY_RUN = f"""{WITH},
    firsts AS (
        SELECT line_id FROM all_rows
        QUALIFY id = min(id) OVER (PARTITION BY restaurant_id, review_id, ts))
SELECT checked.run_id,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN firsts.line_id IS NULL THEN 'duplicate'
            WHEN after_all.line_id IS NULL THEN 'superseded'
            WHEN NOT offensive AND NOT outdated THEN 'processed_only'
            WHEN offensive AND outdated THEN 'discarded_only'
            ELSE 'processed_and_discarded' END AS fate,
       count(*) AS line_count
FROM checked LEFT JOIN firsts USING (line_id) LEFT JOIN after_all USING (line_id)
GROUP BY ALL"""
