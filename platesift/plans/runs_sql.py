"""DuckDB reference queries for the jobs in :mod:`platesift.plans.runs`."""

from platesift.plans.common_sql import (
    IS_DISCARDED,
    IS_PROCESSED,
    REVIEW_COLUMNS_SQL,
    ROUTE_COUNTS,
    WITH,
    latest,
    moderated,
    summary_aggregates,
)

_FIRST_RUN_CTES = f"""{WITH},
    fed AS (SELECT *, line_id AS id FROM valid),
    first_run AS ({moderated(latest("fed"), "waiting_words")})"""

FIRST_RUN_METRICS = f"""{_FIRST_RUN_CTES}
SELECT restaurant_id, {summary_aggregates()}, {ROUTE_COUNTS} FROM first_run GROUP BY restaurant_id"""

FIRST_RUN_LINE_COUNTS = f"""{_FIRST_RUN_CTES}
SELECT *, '20240401_000000' AS run_stamp FROM (
    SELECT 'valid' AS dataset, count(*) AS line_count FROM checked WHERE is_valid
    UNION ALL SELECT 'invalid', count(*) FROM checked WHERE NOT is_valid
    UNION ALL SELECT 'processed', count(*) FROM first_run WHERE {IS_PROCESSED}
    UNION ALL SELECT 'discarded', count(*) FROM first_run WHERE {IS_DISCARDED}
    UNION ALL SELECT 'aggregates', count(DISTINCT restaurant_id) FROM first_run)"""

LATER_RUN_RECORDS = f"""{WITH}
SELECT 'processed' AS dataset, {REVIEW_COLUMNS_SQL} FROM after_all WHERE {IS_PROCESSED}
UNION ALL SELECT 'discarded', {REVIEW_COLUMNS_SQL} FROM after_all WHERE {IS_DISCARDED}"""

_WORD_IS_KNOWN = "(e.run_id <= run OR e.id <= last_stored_word)"

COUNTS_BY_RUN = f"""{WITH},
    waiting AS (
        SELECT run_id AS run, make_timestamp(epoch_us(started_at)) AS clock,
               date_trunc('month', clock) - INTERVAL 1 YEAR
                   + (date_trunc('second', clock) - date_trunc('month', clock)) AS cutoff,
               (SELECT coalesce(max(id), 0) FROM inappropriate_words) AS last_stored_word
        FROM feed_runs
        WHERE run_id IN (SELECT run_id FROM review_lines UNION SELECT run_id FROM word_lines)),
    seen AS (FROM waiting JOIN all_rows ON line_id IS NULL OR run_id <= run),
    published AS ({moderated(latest("seen", "run,"), "all_words", _WORD_IS_KNOWN)})
SELECT run AS run_id, strftime(waiting.clock, '%Y%m%d_%H%M%S') AS run_stamp,
       (SELECT count(*) FROM checked WHERE checked.run_id = run AND is_valid) AS valid_count,
       (SELECT count(*) FROM checked WHERE checked.run_id = run AND NOT is_valid) AS invalid_count,
       count(*) FILTER (NOT offensive OR ts >= waiting.cutoff) AS processed_count,
       count(*) FILTER (offensive OR ts < waiting.cutoff) AS discarded_count,
       count(DISTINCT restaurant_id) AS restaurant_count,
       CAST(coalesce(sum(masks) FILTER (NOT offensive OR ts >= waiting.cutoff), 0) AS BIGINT)
           AS processed_masks
FROM waiting LEFT JOIN published USING (run)
GROUP BY run, waiting.clock"""

RESUMED_RUN_METRICS = f"""{WITH}
FROM (SELECT restaurant_id, {summary_aggregates()} FROM after_all GROUP BY restaurant_id)
JOIN (SELECT restaurant_id, count(*) AS stored_rows FROM all_rows GROUP BY ALL)
USING (restaurant_id)"""
