"""Shared SQL fragments for the DuckDB queries that cross-check the built-in jobs.

The queries follow the definitions as literally as SQL allows and share no code with the jobs.
They assume the reporting policy. DuckDB skips any CTEs that a query does not reference.
"""

NOW = "TIMESTAMP '2024-04-01 00:00:00'"
CUTOFF = "TIMESTAMP '2023-04-01 00:00:00'"
REVIEW_COLUMNS_SQL = "restaurant_id, review_id, text, rating, published_at"

WORD = r"'[\p{L}\p{N}_]+'"

# DuckDB regexes do not support lookarounds, so word boundaries are marked with three Unicode
# noncharacters: one before each word, and two after it, for a match that ends or starts there.
_OPEN = "\ufdd0"
_CLOSE = "\ufdd1"
_AFTER = "\ufdd2"


def instant(text: str) -> str:
    return f"try_strptime(upper({text}), '%Y-%m-%dT%H:%M:%S.%fZ')"


def age(now: str = NOW) -> str:
    return f"((epoch_us({now}) - epoch_us(ts)) // 86400000000)"


def lower(text: str) -> str:
    """Build SQL for Unicode default lowercasing, including the two rules that DuckDB omits."""
    cased = r"\p{Lu}\p{Ll}"
    final_sigma = rf"regexp_replace({text}, '([{cased}])Σ($|[^{cased}])', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i\u0307'))"


def mean_rating(rating: str = "rating") -> str:
    """Build SQL for the exact mean rounded to two decimals, using integers scaled by 10^16."""
    scaled_rating = f"CAST(CAST(CAST({rating} AS VARCHAR) AS DECIMAL(38, 16)) * {10**16} AS HUGEINT)"
    scaled_count = f"CAST(nullif(count({rating}), 0) AS HUGEINT) * {10**16}"
    return f"CAST((200 * sum({scaled_rating}) + {scaled_count}) // (2 * {scaled_count}) AS DOUBLE) / 100"


def summary_aggregates(now: str = NOW) -> str:
    return f"""
        count(*) AS review_count,
        {mean_rating()} AS average_rating,
        CAST(sum(length(text)) // count(*) AS BIGINT) AS average_review_length,
        max({age(now)}) AS age_oldest,
        min({age(now)}) AS age_newest,
        CAST(sum({age(now)}) // count(*) AS BIGINT) AS age_average"""


def _add_word_markers(text: str) -> str:
    return rf"regexp_replace({text}, {WORD}, '{_OPEN}\0{_CLOSE}{_AFTER}', 'g')"


def _strip_word_markers(text: str) -> str:
    return f"translate({text}, '{_OPEN}{_CLOSE}{_AFTER}', '')"


def _entry_list(words_table: str) -> str:
    """Build a one-row query whose ``entries`` lists each pattern and replacement in id order."""
    return f"""
        SELECT coalesce(list({{
            'id': id, 'run_id': run_id, 'hint': lower(upper(word)), 'replacement': lead || '*****',
            'pattern': lead || regexp_escape(stem) || '[^{_CLOSE}]*{_CLOSE}'
        }} ORDER BY id), []) AS entries
        FROM (
            SELECT *, {_add_word_markers("word")} AS marked,
                   if(starts_with(marked, '{_OPEN}'), '', '{_AFTER}') AS lead,
                   if(ends_with(marked, '{_AFTER}'), marked[:-3], marked || '{_OPEN}') AS stem
            FROM {words_table})"""


def moderated(
    relation: str, words_table: str = "inappropriate_words", applies: str = "true"
) -> str:
    """Build a query that masks text with each word list entry in turn and adds moderation metrics.

    The original text is kept as ``written``.
    """
    candidate_entries = (
        f"list_filter(entries, lambda e: {applies} AND contains(folded, e.hint))"
    )
    matches = "regexp_extract_all(so_far.text, e.pattern, 0, 'i')"
    masked_text = "regexp_replace(so_far.text, e.pattern, e.replacement, 'gi')"
    return f"""
        SELECT * EXCLUDE (outcome, masked, folded), masked AS text, outcome.found AS replacements,
               (length(masked) - length(replace(masked, '*****', ''))) // 5 AS masks,
               length(masked) - length(replace(masked, ' ', '')) + 1 AS words,
               (200 * masks + words) // (2 * words) AS pct,
               pct >= 20 AS offensive,
               ts < {CUTOFF} AS outdated
        FROM (
            SELECT source.*,
                   list_reduce({candidate_entries}, lambda so_far, e: {{
                       'text': replace({masked_text}, '*****{_AFTER}', '*****'),
                       'found': so_far.found || list_transform(
                           {matches}, lambda form: {{'entry_id': e.id, 'form': {_strip_word_markers("form")}}})
                   }}, {{
                       'text': {_add_word_markers("written")},
                       'found': CAST([] AS STRUCT(entry_id BIGINT, form VARCHAR)[])
                   }}) AS outcome,
                   {_strip_word_markers("outcome['text']")} AS masked
            FROM (SELECT * RENAME (text AS written), lower(upper(text)) AS folded
                  FROM {relation}) source,
                 ({_entry_list(words_table)}))"""


def latest(relation: str, extra_keys: str = "") -> str:
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (
            PARTITION BY {extra_keys} restaurant_id, review_id ORDER BY ts DESC, id) = 1)"""


def is_feed_time(text: str) -> str:
    pattern = r"'\d{4}-\d\d?-\d\d?[Tt]\d\d?:\d\d?:\d\d?\.\d{1,6}[Zz]'"
    return (
        f"(regexp_full_match({text}, {pattern}) AND NOT starts_with({text}, '0000')"
        f" AND {instant(text)} IS NOT NULL)"
    )


_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# CTEs for the stored review history.
_STORED_CTES = f"""
    stored AS (SELECT *, {instant("published_at")} AS ts FROM reviews),
    versions AS (
        SELECT *, count(*) OVER version AS copies FROM stored
        WINDOW version AS (PARTITION BY restaurant_id, review_id, ts)
        QUALIFY id = min(id) OVER version),
    latest AS {latest("stored")},
    measured AS ({moderated("stored")}),
    current AS ({moderated("latest")})"""

# CTEs for the pending feed: JSON objects, their fields, rejection reasons, and valid lines.
_FEED_CTES = rf"""
    objects AS MATERIALIZED (
        SELECT * FROM review_lines
        WHERE json_valid(line) AND regexp_matches(line, '^[ \t]*\{{') AND NOT regexp_matches(
            regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')),
    fields AS MATERIALIZED (
        SELECT line_id, run_id, key,
               CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS string,
               CASE WHEN type LIKE '%BIGINT' OR type = 'DOUBLE'
                    THEN try_cast(CAST(value AS VARCHAR) AS DOUBLE) END AS number,
               CASE WHEN number = floor(number)
                    THEN try_cast(CAST(value AS VARCHAR) AS BIGINT) END AS whole,
               CASE WHEN string IS NOT NULL THEN 'string' WHEN number = floor(number) THEN 'integer'
                    WHEN number IS NOT NULL THEN 'number' ELSE lower(type) END AS json_type
        FROM objects, json_each(line)
        QUALIFY row_number() OVER (PARTITION BY line_id, key ORDER BY id DESC) = 1),
    typed AS (
        SELECT line_id, objects.run_id,
               max(whole) FILTER (key = 'restaurantId') AS restaurant_id,
               max(whole) FILTER (key = 'reviewId') AS review_id,
               max(string) FILTER (key = 'text') AS text,
               max(number) FILTER (key = 'rating') AS rating,
               max(string) FILTER (key = 'publishedAt') AS published_at
        FROM objects LEFT JOIN fields USING (line_id) GROUP BY ALL),
    expected(key, json_types) AS (VALUES
        ('restaurantId', ['integer']), ('reviewId', ['integer']), ('text', ['string']),
        ('rating', ['integer', 'number']), ('publishedAt', ['string'])),
    reasons AS (
        SELECT line_id, 'malformed' AS reason FROM review_lines ANTI JOIN objects USING (line_id)
        UNION SELECT line_id, 'missing_field'
              FROM (FROM objects, expected) ANTI JOIN fields USING (line_id, key)
        UNION SELECT line_id, 'extra_field' FROM fields ANTI JOIN expected USING (key)
        UNION SELECT line_id, 'wrong_type' FROM fields JOIN expected USING (key)
              WHERE NOT list_contains(json_types, json_type)
        UNION SELECT line_id, 'out_of_range' FROM fields
              WHERE key = 'rating' AND number NOT BETWEEN 1 AND 10
                 OR key IN ('restaurantId', 'reviewId')
                    AND (number <= 0 OR whole IS NULL AND number >= 2 ** 63)
        UNION SELECT line_id, 'empty_text' FROM fields WHERE key = 'text' AND string = ''
        UNION SELECT line_id, 'bad_timestamp' FROM fields
              WHERE key = 'publishedAt' AND string IS NOT NULL AND NOT {is_feed_time("string")}),
    checked AS (
        SELECT *, line_id NOT IN (SELECT line_id FROM reasons) AS is_valid FROM review_lines),
    valid AS (
        SELECT *, {instant("published_at")} AS ts FROM typed ANTI JOIN reasons USING (line_id)),
    waiting_words AS (
        SELECT line_id AS id, regexp_replace(line, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS word, run_id
        FROM word_lines WHERE word <> '')"""

# CTEs for the store after all pending reviews and words have been loaded.
_LOADED_CTES = f"""
    all_rows AS (
        SELECT id, {REVIEW_COLUMNS_SQL}, run_id, ts, CAST(NULL AS BIGINT) AS line_id FROM stored
        UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM reviews) + row_number() OVER (ORDER BY line_id),
               {REVIEW_COLUMNS_SQL}, run_id, ts, line_id
        FROM valid),
    all_words AS (
        SELECT id, word, run_id FROM inappropriate_words
        UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM inappropriate_words)
               + row_number() OVER (ORDER BY id), word, run_id
        FROM waiting_words),
    after_feed AS ({moderated(latest("all_rows"))}),
    after_all AS ({moderated(latest("all_rows"), "all_words")})"""

WITH = f"WITH RECURSIVE {_STORED_CTES}, {_FEED_CTES}, {_LOADED_CTES}"

IS_PROCESSED = "NOT (offensive AND outdated)"
IS_DISCARDED = "(offensive OR outdated)"
ROUTE_COUNTS = f"""
    count(*) FILTER ({IS_PROCESSED}) AS processed_count,
    count(*) FILTER ({IS_DISCARDED}) AS discarded_count"""
