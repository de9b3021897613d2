"""DuckDB reference queries for the exact jobs in :mod:`platesift.plans.restaurants`."""

from platesift.plans.common_sql import (
    IS_DISCARDED,
    IS_PROCESSED,
    REVIEW_COLUMNS_SQL,
    WITH,
    mean_rating,
)

TOP_RATED = f"""{WITH}
SELECT restaurant_id,
       row_number() OVER (ORDER BY average_rating DESC, rated_count DESC, restaurant_id) AS place,
       rated_count, average_rating
FROM (SELECT restaurant_id, count(rating) AS rated_count, {mean_rating()} AS average_rating
      FROM latest GROUP BY restaurant_id)
WHERE rated_count >= 10 QUALIFY place <= 100"""

RATING_HISTOGRAM = f"""{WITH}
SELECT restaurant_id, CAST(floor(rating) AS INTEGER) AS band, count(*) AS review_count,
       review_count / sum(review_count) OVER place AS band_share,
       sum(review_count) OVER (place ORDER BY band) / sum(review_count) OVER place
           AS cumulative_share
FROM latest WHERE rating IS NOT NULL GROUP BY restaurant_id, band
WINDOW place AS (PARTITION BY restaurant_id)"""

MONTHLY_TREND = f"""{WITH}
SELECT DISTINCT restaurant_id, month_start,
       count(*) OVER this_month AS review_count, avg(rating) OVER this_month AS average_rating,
       count(*) OVER this_year AS trailing_count, avg(rating) OVER this_year AS trailing_average
FROM (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month_start FROM latest)
WINDOW this_month AS (PARTITION BY restaurant_id, month_start),
       this_year AS (PARTITION BY restaurant_id ORDER BY month_start
                     RANGE BETWEEN INTERVAL 11 MONTHS PRECEDING AND CURRENT ROW)"""

MODERATION_IMPACT = f"""{WITH}
SELECT *,
       if(average_all IS NULL, NULL, rank() OVER (ORDER BY average_all DESC)) AS rank_all,
       if(average_kept IS NULL, NULL, rank() OVER (ORDER BY average_kept DESC)) AS rank_kept
FROM (SELECT restaurant_id, {mean_rating()} AS average_all, {mean_rating("kept")} AS average_kept
      FROM (SELECT *, if({IS_DISCARDED}, NULL, rating) AS kept FROM current)
      GROUP BY restaurant_id)"""

LATEST_PROCESSED = f"""{WITH}
SELECT {REVIEW_COLUMNS_SQL},
       CAST(row_number() OVER (PARTITION BY restaurant_id ORDER BY ts DESC, review_id) AS INTEGER)
           AS place
FROM current WHERE {IS_PROCESSED} QUALIFY place <= 5"""

ROLLUP_BY_PERIOD = f"""{WITH}
SELECT time_span, count(*) AS review_count, count(DISTINCT restaurant_id) AS restaurant_count,
       count(*) FILTER (offensive) AS offensive_count, avg(rating) AS average_rating
FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS time_span
      FROM current)
GROUP BY time_span"""
