"""DuckDB SQL equivalents of the :mod:`platesift.plans.corrections` jobs with default arguments."""

from platesift.plans.common_sql import (
    IS_DISCARDED,
    IS_PROCESSED,
    WITH,
    latest,
    moderated,
    summary_aggregates,
)

RETAINED_AFTER_ERASURE = f"""{WITH},
    kept AS (FROM after_all ANTI JOIN erasure_requests USING (restaurant_id, review_id)),
    named AS (
        SELECT restaurant_id, review_id, if(is_valid, 'valid', 'invalid') AS place
        FROM typed JOIN checked USING (line_id) WHERE restaurant_id > 0 AND review_id > 0
        UNION ALL
        SELECT restaurant_id, review_id, 'version'
        FROM (SELECT DISTINCT restaurant_id, review_id, ts FROM all_rows)),
    places AS (
        SELECT restaurant_id, place
        FROM named ANTI JOIN erasure_requests USING (restaurant_id, review_id)
        UNION ALL SELECT restaurant_id, 'before' FROM after_all
        UNION ALL SELECT restaurant_id, 'live' FROM kept
        UNION ALL SELECT restaurant_id, 'processed' FROM kept WHERE {IS_PROCESSED}
        UNION ALL SELECT restaurant_id, 'discarded' FROM kept WHERE {IS_DISCARDED})
FROM (
    SELECT restaurant_id,
           count(*) FILTER (place = 'before') - count(*) FILTER (place = 'live') AS erased_reviews,
           count(*) FILTER (place = 'live') AS live_rows,
           count(*) FILTER (place = 'version') - live_rows AS archived_rows,
           count(*) FILTER (place = 'valid') AS valid_lines,
           count(*) FILTER (place = 'invalid') AS invalid_lines,
           count(*) FILTER (place = 'processed') AS processed_count,
           count(*) FILTER (place = 'discarded') AS discarded_count
    FROM places GROUP BY restaurant_id HAVING bool_or(place = 'before'))
LEFT JOIN (SELECT restaurant_id, {summary_aggregates()} FROM kept GROUP BY restaurant_id)
USING (restaurant_id)"""

UNMASKED_REVIEWS = f"""{WITH},
    remaining AS (
        FROM inappropriate_words
        WHERE lower(word) NOT IN ('dump', 'slop', 'écrôzz', 'gutter swill')),
    later AS ({moderated("latest", "remaining")})
SELECT restaurant_id, review_id, earlier.text AS old_text, later.text AS new_text,
       earlier.pct / 100 AS old_ratio, later.pct / 100 AS new_ratio,
       earlier.offensive AND NOT later.offensive AS no_longer_offensive
FROM current earlier JOIN later USING (restaurant_id, review_id)
WHERE earlier.text <> later.text"""

EFFECTS_OF_WITHDRAWAL = f"""{WITH},
    other_rows AS (FROM stored WHERE run_id <> 11),
    other_words AS (FROM inappropriate_words WHERE run_id <> 11),
    later AS ({moderated(latest("other_rows"), "other_words")})
SELECT restaurant_id, review_id,
       CASE WHEN later.id IS NULL THEN 'removed' WHEN later.ts < earlier.ts THEN 'reverted'
            WHEN later.id <> earlier.id THEN 'replaced'
            WHEN later.text <> earlier.text THEN 'remasked' END AS effect,
       later.id, later.text, later.rating, later.published_at
FROM current earlier LEFT JOIN later USING (restaurant_id, review_id)
WHERE effect IS NOT NULL"""

REPLAYED_LINE_OUTCOMES = f"""{WITH},
    meeting_new_rules AS (
        SELECT line_id FROM fields JOIN objects USING (line_id) GROUP BY line_id
        HAVING (bool_or(key = 'appVersion') OR NOT bool_or(key = 'channel'))
           AND (bool_or(key = 'text' AND length(string) >= 100)
                OR NOT bool_or(key = 'helpfulVotes'))
           AND NOT bool_or(key = 'photos' AND json_type = 'array' AND (
               json_array_length(line, '$.photos') > 1
               OR coalesce(json_type(line, '$.photos[0]') <> 'VARCHAR', false)))),
    accepted AS (
        SELECT *, try_strptime(upper(published_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS ts
        FROM typed SEMI JOIN meeting_new_rules USING (line_id)
        WHERE line_id IN (
            SELECT line_id FROM reasons GROUP BY ALL HAVING bool_and(reason = 'extra_field'))),
    final AS (
        SELECT restaurant_id, review_id, ts, CAST(NULL AS BIGINT) AS line_id FROM all_rows
        UNION ALL SELECT restaurant_id, review_id, ts, line_id FROM accepted),
    fates AS (
        SELECT line_id,
               CASE WHEN row_number() OVER version > 1 THEN 'duplicate'
                    WHEN ts < max(ts) OVER review THEN 'superseded'
                    WHEN bool_or(line_id IS NULL) OVER review THEN 'updated'
                    ELSE 'inserted' END AS fate
        FROM final
        WINDOW review AS (PARTITION BY restaurant_id, review_id),
               version AS (PARTITION BY restaurant_id, review_id, ts ORDER BY line_id NULLS FIRST))
SELECT line, coalesce(fate, 'invalid') AS fate
FROM checked LEFT JOIN fates USING (line_id) WHERE NOT is_valid"""
