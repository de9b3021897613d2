"""Brute-force DuckDB reference queries for the corpus jobs. Input ids must be unique."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _words(text_expr: str) -> str:
    """Build SQL with one row per ``word``, its 1-based ``place`` and its document's ``n_words``."""
    return f"""
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place,
           len(found) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({text_expr}, {_WORD_PATTERN}) AS found FROM documents)
    """


def _ngram_sql(ngram_size: int) -> str:
    return f"""
    string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)
    """


# Compute each node's connected ``component`` from the symmetric edge list ``links (node, other)``.
_COMPONENTS_SQL = """
reached AS (
    SELECT node, node AS other FROM links
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other),
components AS (SELECT node, min(other) AS component FROM reached GROUP BY node)
"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT *, {_ngram_sql(5)} AS shingle FROM ({_words(_LOWERCASE_TEXT_SQL)}))
    WHERE place <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
{_COMPONENTS_SQL}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
LEFT JOIN components ON node = doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END),
{_COMPONENTS_SQL}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
       coalesce(component, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON node = vec_id
"""

DOCUMENTS_WITHOUT_REPEATS = f"""
WITH
windows AS (SELECT *, {_ngram_sql(50)} AS phrase FROM ({_words("text")})),
judged AS (
    SELECT doc_id, place, word,
           place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
