"""DuckDB reference queries for the exact jobs in :mod:`platesift.plans.history`."""

from platesift.plans.common_sql import REVIEW_COLUMNS_SQL, WITH, age, moderated

DISTINCT_VERSIONS = f"{WITH} SELECT id, {REVIEW_COLUMNS_SQL}, copies FROM versions"

LATEST_VERSIONS = f"{WITH} SELECT {REVIEW_COLUMNS_SQL}, id FROM latest"

_TIMELINE = """
SELECT restaurant_id, review_id, row_number() OVER review AS version_no, text, rating,
       ts AS valid_from, lead(ts) OVER review AS valid_to
FROM versions WINDOW review AS (PARTITION BY restaurant_id, review_id ORDER BY ts)"""

VERSION_TIMELINE = f"{WITH} {_TIMELINE}"

AS_OF_LOOKUP_RESULTS = f"""{WITH},
    asked AS (SELECT * REPLACE (make_timestamp(epoch_us(as_of)) AS as_of) FROM review_lookups)
SELECT asked.*, version_no, text, rating, valid_from, valid_to
FROM asked LEFT JOIN ({_TIMELINE}) periods
  ON asked.restaurant_id = periods.restaurant_id AND asked.review_id = periods.review_id
 AND valid_from <= as_of AND as_of < coalesce(valid_to, 'infinity')"""

COMPACTION_BY_MONTH = f"""{WITH}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start,
       count(*) FILTER (is_live) AS live_rows,
       count(*) FILTER (NOT is_live) AS archived_rows,
       CAST(sum(copies - 1) AS BIGINT) AS dropped_rows
FROM (SELECT *, id IN (SELECT id FROM latest) AS is_live FROM versions)
GROUP BY month_start"""

ARRIVAL_KINDS = f"""{WITH}
SELECT id, count(*) OVER earlier + 1 AS arrival_no,
       CASE WHEN arrival_no = 1 THEN 'new'
            WHEN id > min(id) OVER (PARTITION BY restaurant_id, review_id, ts) THEN 'resent'
            WHEN ts > max(ts) OVER earlier THEN 'edit' ELSE 'stale' END AS arrival_kind
FROM stored
WINDOW earlier AS (PARTITION BY restaurant_id, review_id ORDER BY id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

CONFLICTING_DUPLICATES = f"""{WITH}
SELECT min(id) AS kept_id, restaurant_id, review_id, count(*) AS copies,
       count(DISTINCT text) AS text_variants, count(DISTINCT [rating]) AS rating_variants
FROM stored GROUP BY restaurant_id, review_id, ts
HAVING text_variants > 1 OR rating_variants > 1"""

ARRIVAL_LATENESS = f"""{WITH}
SELECT run_id, count(*) AS version_count,
       count(*) FILTER (epoch_us(ts) > epoch_us(started_at)) AS future_count,
       count(*) FILTER (epoch_us(ts) <= epoch_us(previous_start)) AS late_count,
       max({age("started_at")}) AS max_delay_days,
       avg({age("started_at")}) AS average_delay_days
FROM versions
JOIN (SELECT *, lag(started_at) OVER (ORDER BY run_id) AS previous_start FROM feed_runs)
USING (run_id)
GROUP BY run_id"""

EDIT_EFFECTS = f"""{WITH}
SELECT restaurant_id, review_id, count(*) AS version_count,
       first(rating ORDER BY ts) AS first_rating, last(rating ORDER BY ts) AS latest_rating,
       first(written ORDER BY ts) <> last(written ORDER BY ts) AS text_changed,
       first(pct ORDER BY ts) / 100 AS first_ratio, last(pct ORDER BY ts) / 100 AS latest_ratio
FROM ({moderated("versions")})
GROUP BY restaurant_id, review_id HAVING version_count > 1"""

REPOSTS = f"""{WITH}
SELECT restaurant_id, review_id, lag(review_id) OVER alike AS previous_review_id
FROM latest WINDOW alike AS (PARTITION BY restaurant_id, text, rating ORDER BY ts, review_id)
QUALIFY ts <= lag(ts) OVER alike + INTERVAL 24 HOURS"""
