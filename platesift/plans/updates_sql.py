"""DuckDB reference queries for the jobs in :mod:`platesift.plans.updates`."""

from platesift.plans.common_sql import (
    IS_PROCESSED,
    REVIEW_COLUMNS_SQL,
    WITH,
    latest,
    moderated,
    summary_aggregates,
)

MERGED_REVIEWS = f"""{WITH}
SELECT {REVIEW_COLUMNS_SQL},
       CASE WHEN line_id IS NULL THEN 'unchanged' WHEN was_held THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM {latest("all_rows")}
LEFT JOIN (SELECT restaurant_id, review_id, true AS was_held FROM latest)
USING (restaurant_id, review_id)"""

MERGED_SUMMARY = f"""{WITH},
    earlier AS (SELECT restaurant_id, {summary_aggregates()} FROM current GROUP BY restaurant_id),
    later AS (SELECT restaurant_id, {summary_aggregates()} FROM after_feed GROUP BY restaurant_id)
SELECT later.*,
       CASE WHEN earlier.restaurant_id IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS outcome
FROM later LEFT JOIN earlier ON earlier.restaurant_id = later.restaurant_id"""

REMASKED_REVIEWS = f"""{WITH},
    later AS ({moderated("latest", "all_words")})
SELECT restaurant_id, review_id, later.text,
       earlier.pct / 100 AS old_ratio, later.pct / 100 AS new_ratio,
       later.offensive AND NOT earlier.offensive AS newly_offensive
FROM current earlier JOIN later USING (restaurant_id, review_id)
WHERE earlier.text <> later.text"""

PROCESSED_CHANGES = f"""{WITH},
    earlier AS (SELECT {REVIEW_COLUMNS_SQL} FROM current WHERE {IS_PROCESSED}),
    later AS (SELECT {REVIEW_COLUMNS_SQL} FROM after_all WHERE {IS_PROCESSED})
SELECT *, 'added' AS change_type FROM later ANTI JOIN earlier USING (restaurant_id, review_id)
UNION ALL SELECT *, 'removed' FROM earlier ANTI JOIN later USING (restaurant_id, review_id)
UNION ALL SELECT *, 'changed'
          FROM (FROM later EXCEPT FROM earlier)
          SEMI JOIN earlier USING (restaurant_id, review_id)"""

AGED_OUT_REVIEWS = f"""{WITH}
SELECT restaurant_id, review_id, published_at,
       if(offensive, 'leaves_processed', 'joins_discarded') AS effect
FROM current WHERE outdated AND ts >= TIMESTAMP '2023-03-01 00:00:00'"""

VIEW_SNAPSHOTS = f"""{WITH}
SELECT 'before' AS reading, restaurant_id, {summary_aggregates("TIMESTAMP '2024-02-01 00:00:00'")},
       count(*) FILTER (offensive) AS offensive_count,
       count(*) FILTER (ts < TIMESTAMP '2023-02-01 00:00:00') AS outdated_count
FROM current GROUP BY restaurant_id
UNION ALL
SELECT 'after', restaurant_id, {summary_aggregates()},
       count(*) FILTER (offensive), count(*) FILTER (outdated)
FROM after_all GROUP BY restaurant_id"""
