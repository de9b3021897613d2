"""DuckDB reference queries for the exact jobs in :mod:`platesift.plans.moderation`."""

from platesift.plans.common_sql import NOW, WITH, WORD, lower

VIOLATIONS_BY_RESTAURANT = f"""{WITH}
SELECT restaurant_id,
       count(*) FILTER (NOT offensive AND NOT outdated) AS clean_count,
       count(*) FILTER (offensive AND NOT outdated) AS offensive_only_count,
       count(*) FILTER (NOT offensive AND outdated) AS outdated_only_count,
       count(*) FILTER (offensive AND outdated) AS both_count
FROM current GROUP BY restaurant_id"""

LIMIT_SWEEP = f"""{WITH},
    limits AS (
        SELECT CAST(t.range AS INT) AS threshold_pct, CAST(y.range AS INT) AS age_limit_years,
               {NOW} - to_years(age_limit_years) AS cutoff
        FROM range(5, 51, 5) t, range(1, 4) y),
    places AS (
        SELECT threshold_pct, age_limit_years, count(id) AS held,
               count(*) FILTER (pct < threshold_pct OR ts >= cutoff) AS processed,
               count(*) FILTER (pct >= threshold_pct OR ts < cutoff) AS discarded
        FROM limits LEFT JOIN current ON true
        GROUP BY threshold_pct, age_limit_years, restaurant_id)
SELECT threshold_pct, age_limit_years, CAST(sum(processed) AS BIGINT) AS processed_count,
       CAST(sum(discarded) AS BIGINT) AS discarded_count,
       count(*) FILTER (held > 0 AND discarded = held) AS emptied_restaurants
FROM places GROUP BY ALL"""

THRESHOLD_SCORES = f"""{WITH},
    labels AS (
        SELECT stored_id AS id, last(is_offensive ORDER BY decided_at, is_offensive) AS guilty
        FROM review_verdicts WHERE is_offensive IS NOT NULL AND decided_at IS NOT NULL GROUP BY ALL)
SELECT CAST(range AS INTEGER) AS threshold_pct,
       count(*) FILTER (pct >= range AND guilty) AS true_positives,
       count(*) FILTER (pct >= range AND NOT guilty) AS false_positives,
       count(*) FILTER (pct < range AND guilty) AS false_negatives,
       count(*) FILTER (pct < range AND NOT guilty) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall
FROM range(1, 51) LEFT JOIN (FROM measured JOIN labels USING (id)) ON true
GROUP BY range"""

AUDIT_SAMPLE = f"""{WITH}
SELECT restaurant_id, review_id,
       CASE WHEN offensive AND outdated THEN 'both' WHEN offensive THEN 'offensive'
            WHEN outdated THEN 'outdated' ELSE 'clean' END AS stratum,
       text, count(*) OVER (PARTITION BY stratum) AS stratum_size
FROM current
QUALIFY row_number() OVER (
    PARTITION BY stratum ORDER BY sha256(restaurant_id || ':' || review_id)) <= 100"""

_REPLACEMENT_CTES = f"""{WITH},
    replaced AS (
        SELECT restaurant_id, review_id, rating, unnest(replacements, recursive := true)
        FROM current)"""

HITS_BY_ENTRY = f"""{_REPLACEMENT_CTES}
SELECT id, word, count(entry_id) AS match_count,
       count(DISTINCT restaurant_id || ':' || review_id) AS review_count,
       count(DISTINCT restaurant_id) AS restaurant_count
FROM inappropriate_words LEFT JOIN replaced ON entry_id = id
GROUP BY id, word"""

MASKED_FORMS = f"""{_REPLACEMENT_CTES}
SELECT word_form, CAST(sum(matches) AS BIGINT) AS match_count, count(*) AS review_count,
       avg(rating) AS average_rating
FROM (SELECT restaurant_id, review_id, rating, {lower("form")} AS word_form, count(*) AS matches
      FROM replaced GROUP BY ALL)
GROUP BY word_form"""

ASTERISK_FALSE_POSITIVES = f"""{WITH}
SELECT restaurant_id, review_id, text, rating, pct / 100 AS swear_word_ratio
FROM current WHERE offensive AND text = written"""

_VOCABULARY_CTES = f"""{WITH},
    vocabulary AS MATERIALIZED (
        SELECT {lower("spelled")} AS word, count(DISTINCT id) AS review_count,
               count(DISTINCT id) FILTER (flagged) AS flagged_count
        FROM (SELECT id, text <> written AS flagged,
                     unnest(regexp_extract_all(text, {WORD})) AS spelled FROM current)
        GROUP BY word)"""

CANDIDATE_WORDS = f"""{_VOCABULARY_CTES}
SELECT word, review_count, flagged_count, flagged_count * total / (review_count * flagged) AS lift
FROM vocabulary,
     (SELECT count(*) AS total, count(*) FILTER (text <> written) AS flagged FROM current)
WHERE flagged_count >= 5 AND flagged_count * total >= 3 * review_count * flagged"""

SPELLING_CHAINS = f"""{_VOCABULARY_CTES},
    reached(word, root_word, hops) USING KEY (word) AS (
        SELECT DISTINCT root, root, 0
        FROM (SELECT {lower("word")} AS root FROM inappropriate_words
              WHERE regexp_full_match(word, {WORD}))
        WHERE length(root) >= 5
        UNION ALL
        SELECT next.word, min(last.root_word), min(last.hops) + 1
        FROM reached last JOIN vocabulary next
          ON abs(length(next.word) - length(last.word)) <= 1
         AND (left(next.word, 2) = left(last.word, 2) OR right(next.word, 2) = right(last.word, 2))
        WHERE length(next.word) >= 5 AND next.word NOT IN (SELECT word FROM recurring.reached)
          AND list_bool_or(list_transform(
              range(greatest(length(next.word), length(last.word))),
              lambda kept: left(next.word, kept) = left(last.word, kept)
                  AND right(next.word, greatest(length(next.word), length(last.word)) - kept - 1)
                    = right(last.word, greatest(length(next.word), length(last.word)) - kept - 1)))
        GROUP BY next.word)
SELECT word, root_word, hops, review_count FROM reached JOIN vocabulary USING (word)
WHERE hops > 0"""
