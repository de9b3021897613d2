"""SQL views that are saved with a store and always reflect its contents at query time.

The views are plain SQL over the store's directories, which Spark resolves again for every query.
The script ``<store>/views/create.sql`` does not depend on this library, so it also works with
``spark-sql -i``. Each query compiles the word list into a few regexes and masks the text as
described in :mod:`platesift.functions.lexicon`.
"""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import SparkSession

from platesift.functions.arithmetic import average_rating_sql
from platesift.functions.instants import DAY, SECOND
from platesift.functions.lexicon import WORD_CLASS
from platesift.functions.sql_text import quote
from platesift.functions.text import MASK
from platesift.model import REVIEW_COLUMNS
from platesift.policy import Policy
from platesift.sources import files
from platesift.sources.store import ReviewStore
from platesift.sources.tables import Table

_STATEMENT_TERMINATOR = ";\n\n"
_NOW = "unix_micros(coalesce(review_clock, current_timestamp()))"
_FACTORED_PREFIX_LENGTH = 3


def define_views(store: ReviewStore) -> str:
    """Write the view DDL script to the store if it does not exist, and return its path.

    A store that builds on existing data must adopt that data before this is called.
    """
    path = f"{store.path}/views/create.sql"
    if not files.exists(store.spark, path):
        files.write_text(
            store.spark,
            path,
            "".join(
                stmt + _STATEMENT_TERMINATOR for stmt in _build_view_statements(store)
            ),
        )
    return path


def register_views(store: ReviewStore, policy: Policy | None = None) -> None:
    """Offer ``reviews``, ``inappropriate_words``, ``current_reviews`` and ``restaurant_summary``.

    Without a policy they use the standard limits and the time of each query. A reader can also set
    the clock in SQL: ``SET VARIABLE review_clock = TIMESTAMP '2024-04-01 00:00:00Z'``.
    """
    spark = store.spark
    for statement in files.read_text(spark, define_views(store)).split(
        _STATEMENT_TERMINATOR
    )[:-1]:
        spark.sql(statement)
    if policy is not None:
        _set_policy(spark, policy)


def _set_policy(spark: SparkSession, policy: Policy) -> None:
    spark.sql(
        f"SET VARIABLE review_clock = TIMESTAMP '{policy.now.isoformat()}',"
        f" review_offensive_pct = {policy.offensive_pct:d},"
        f" review_max_age_years = {policy.max_age_years:d}, review_strict = {bool(policy.strict)}"
    )


def _build_view_statements(store: ReviewStore) -> list[str]:
    variables = {
        "review_clock": "TIMESTAMP",
        "review_offensive_pct": f"INT DEFAULT {Policy.offensive_pct}",
        "review_max_age_years": f"INT DEFAULT {Policy.max_age_years}",
        "review_strict": f"BOOLEAN DEFAULT {Policy.strict}",
    }
    views = {
        "reviews": _live_rows_sql(store, store.reviews),
        "inappropriate_words": _live_rows_sql(store, store.words),
        "current_reviews": f"SELECT * EXCEPT (ratio_pct, age) FROM ({_moderated_reviews_sql()})",
        "restaurant_summary": f"""
            SELECT restaurant_id, count(*) AS review_count,
                   {average_rating_sql()} AS average_rating,
                   sum(length(text)) div count(*) AS average_review_length, max(age) AS age_oldest,
                   min(age) AS age_newest, sum(age) div count(*) AS age_average
            FROM ({_moderated_reviews_sql()})
            WHERE NOT review_strict OR ratio_pct < review_offensive_pct AND NOT is_outdated
            GROUP BY restaurant_id""",
    }
    return [
        f"DECLARE OR REPLACE VARIABLE {name} {ddl}" for name, ddl in variables.items()
    ] + [
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}"
        for name, query in views.items()
    ]


def _live_rows_sql(store: ReviewStore, table: Table) -> str:
    """Return the SQL equivalent of :meth:`Table.read`.

    Also writes an empty placeholder dataset so that the glob matches before the first commit.
    """
    spark = store.spark
    name = table.path.rpartition("/")[2]
    files.publish(
        spark, f"{store.path}/views/0-part-{name}", table.read().limit(0).write.parquet
    )
    commit_glob = f"{name}/{'[0-9]' * 8}-{{part,packed,full,merged}}-*"
    paths = _quote_path(
        f"{files.qualify_path(spark, store.path)}/{{views/0-part-{name},{commit_glob}}}"
    )
    relative_path = "substring_index(_metadata.file_path, '/', -2)"
    version = f"int(substring_index({relative_path}, '-', 1))"
    kind = f"substring_index(substring_index({relative_path}, '-', 2), '-', -1)"

    def latest_version_sql(kinds: str) -> str:
        matching_files = f"binaryFile.{paths} WHERE {kind} IN {kinds}"
        return f"(SELECT zeroifnull(max({version})) FROM {matching_files})"

    snapshot_version = latest_version_sql("('full', 'merged')")
    columns = ", ".join(
        f"CAST({f.name} AS {f.dataType.simpleString()}) {f.name}" for f in table.schema
    )
    query = f"""
        SELECT {columns} FROM (SELECT *, {version} AS number, {kind} AS kind FROM parquet.{paths})
        WHERE number >= {snapshot_version} AND (kind != 'part' OR number > {latest_version_sql("('packed')")})"""
    if (adopted_path := table.adopted_path()) is not None:
        source = _quote_path(files.qualify_path(spark, adopted_path))
        query += f" UNION ALL SELECT {columns} FROM parquet.{source} WHERE {snapshot_version} = 0"
    return query


def _moderated_reviews_sql() -> str:
    """Return SQL for the latest version of each review, with masked text and moderation metrics."""

    def count_sql(literal: str) -> str:
        return f"(octet_length(text) - octet_length(replace(text, '{literal}'))) div {len(literal)}"

    word_count = f"({count_sql(' ')} + 1)"
    today = f"date_from_unix_date(int(({_NOW} - pmod({_NOW}, {DAY})) div {DAY}))"
    cutoff_month = f"add_months(trunc({today}, 'month'), -12 * review_max_age_years)"
    time_of_day = f"pmod({_NOW}, {DAY}) - pmod({_NOW}, {SECOND})"
    cutoff = f"(unix_date({cutoff_month}) + day({today}) - 1) * {DAY} + {time_of_day}"
    return f"""
        SELECT {", ".join(REVIEW_COLUMNS)},
               (200 * ({count_sql(MASK)}) + {word_count}) div (2 * {word_count}) AS ratio_pct,
               ratio_pct / 100 AS swear_word_ratio,
               micros < {cutoff} AS is_outdated,
               ({_NOW} - micros) div {DAY} AS age
        FROM (
            SELECT * EXCEPT (text), {_masked_text_sql()} AS text
            FROM (
                SELECT *, ({_lexicon_sql()}) AS lexicon
                FROM (
                    SELECT *, row_number() OVER (
                        PARTITION BY restaurant_id, review_id ORDER BY micros DESC, id) AS place
                    FROM (SELECT *, unix_micros(timestamp(upper(published_at))) AS micros
                          FROM reviews))
                WHERE place = 1))"""


def _lexicon_sql() -> str:
    """Return SQL that aggregates the word list into a struct of ``entries`` and combined regexes."""
    whole_word = f"concat({_trie_regex_sql('plain', f'(?<!{WORD_CLASS})')}, {quote(f'{WORD_CLASS}*+')})"
    return f"""
        SELECT named_struct(
            'entries', entries, 'any_entry', {_trie_regex_sql("openings")},
            'any_phrase', {_trie_regex_sql("phrases")}, 'plain_word', {whole_word})
        FROM (
            SELECT sort_array(collect_list(struct(id, is_plain, hint, pattern))) AS entries,
                   sort_array(collect_set(opening)) AS openings,
                   sort_array(collect_set(if(is_plain, opening, NULL))) AS plain,
                   sort_array(collect_set(if(is_plain, NULL, opening))) AS phrases
            FROM ({_entries()}))"""


def _entries() -> str:
    """Return SQL for each entry's regex and the prefix that a text must contain for it to match.

    The prefix, ``opening``, is the entry up to its first literal mask; ``hint`` is its case-folded
    form.
    """

    def if_matches_sql(regex: str, then: str, otherwise: str) -> str:
        return f"if(word RLIKE {quote(regex)}, {quote(then)}, {quote(otherwise)})"

    lookbehind = if_matches_sql(
        rf"\A{WORD_CLASS}", f"(?<!{WORD_CLASS})", f"(?<={WORD_CLASS})"
    )
    suffix = if_matches_sql(rf"{WORD_CLASS}\z", f"{WORD_CLASS}*+", f"{WORD_CLASS}++")
    pattern = (
        f"concat({lookbehind}, '(?iu:', {_escape_regex_sql('word')}, ')', {suffix})"
    )
    # Java matches a standalone ß case-insensitively only if the pattern uses its capital form.
    normalized_word = (
        f"translate(word, '{ascii_uppercase}\\u00df', '{ascii_lowercase}\\u1e9e')"
    )
    return f"""
        SELECT id, word RLIKE {quote(rf"\A{WORD_CLASS}++\z")} AS is_plain, {pattern} AS pattern,
               substring_index(word, '{MASK}', 1) AS opening, {_casefold_sql("opening")} AS hint
        FROM (SELECT min(id) AS id, {normalized_word} AS word FROM inappropriate_words AS listed
              GROUP BY listed.word, if(contains(listed.word, '{MASK}'), listed.id, NULL))"""


def _trie_regex_sql(words: str, lookbehind: str = "") -> str:
    """Return SQL that builds a case-insensitive trie regex from a sorted array of words.

    Shared prefixes are tested only once: each word closes the groups that it does not share with
    the previous word, then opens its own. The regex starts with a branch that never matches, which
    is the only branch when the array is empty.
    """
    depth = _FACTORED_PREFIX_LENGTH
    prefix_chars = [
        _escape_regex_sql(f"substr(word, {i + 1}, 1)") for i in range(depth)
    ]

    def branch_sql(shared_len: int) -> str:
        open_groups = "".join(f"{char}, '(?:', " for char in prefix_chars[shared_len:])
        suffix = _escape_regex_sql(f"substr(word, {depth + 1})")
        return f"concat('{')' * (depth - shared_len)}|', {open_groups}{suffix})"

    cases = " ".join(
        f"WHEN left(word, {shared_len}) = left(get({words}, nth - 1), {shared_len}) THEN {branch_sql(shared_len)}"
        for shared_len in range(depth, 0, -1)
    )
    branches = (
        f"transform({words}, (word, nth) -> CASE {cases} ELSE {branch_sql(0)} END)"
    )
    prefilter = ", ".join(
        _prefilter_char_class_sql(words, char) for char in prefix_chars
    )
    return (
        f"concat('(?=', {prefilter}, ')', {quote(lookbehind)},"
        f" '(?iu:(?!){'(?:' * depth}', array_join({branches}, ''), '{')' * depth})')"
    )


def _prefilter_char_class_sql(words: str, char_expr: str) -> str:
    """Return SQL for a cheap character class that prefilters one position of a match.

    The class excludes common characters that no word has at that position. It is an empty string if
    any word is too short to reach the position.
    """
    used_chars = f"array_distinct(transform({words}, word -> {char_expr}))"
    used_regex = f"concat('(?iu)', array_join({used_chars}, '|'))"
    unused_chars = f"regexp_replace('{ascii_letters}{digits} .,', {used_regex}, '')"
    return (
        f"if(array_contains({used_chars}, ''), '',"
        f" replace(concat('[^', {unused_chars}, ']'), '[^]', '(?s:.)'))"
    )


def _masked_text_sql() -> str:
    """Return SQL for the masked text. Only texts containing a phrase are masked entry by entry.

    ``lexicon`` is referenced only once, or Spark would copy it into every row. Unlike ``RLIKE``,
    ``regexp_instr`` caches the compiled pattern even when it is not a constant.
    """
    matched_words = "array_join(regexp_extract_all(text, known.plain_word, 0), ' ')"
    casefolded = f"named_struct('words', {_casefold_sql(matched_words)}, 'text', {_casefold_sql('text')})"
    is_candidate = "contains(if(entry.is_plain, folded.words, folded.text), entry.hint)"
    candidates = f"filter(known.entries, entry -> {is_candidate})"
    return f"""transform(array(lexicon), known -> CASE
        WHEN regexp_instr(text, known.any_entry) = 0 THEN text
        WHEN regexp_instr(text, known.any_phrase) = 0
            THEN regexp_replace(text, known.plain_word, '{MASK}')
        ELSE aggregate(transform(array({casefolded}), folded -> {candidates})[0], text,
                       (so_far, entry) -> regexp_replace(so_far, entry.pattern, '{MASK}'))
        END)[0]"""


def _escape_regex_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {quote(r'\p{Punct}')}, {quote(r'\\$0')})"


def _casefold_sql(expr: str) -> str:
    """Return SQL that case-folds ``expr`` and drops the combining dot left by lowercasing İ."""
    return f"replace(upper(lower({expr})), '\\u0307')"


def _quote_path(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"
