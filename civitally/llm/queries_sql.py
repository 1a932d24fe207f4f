"""DuckDB reference SQL for the corpus queries that do not use a trained model."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_SUBSTRINGS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS wording
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc, word, place, is_whole AND count(*) OVER (PARTITION BY wording) > 1 AS is_repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc) GROUP BY doc, doc_id"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS latest
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM latest AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, latest, NULL) AS refers_to
FROM judged"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL.format(text=_LOWER_CASE_SQL)} AS words
    FROM documents
), words AS (
    SELECT doc, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(n, 4)
), sizes AS MATERIALIZED (
    SELECT doc, doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc) GROUP BY ALL
), common AS (
    SELECT a.doc, b.doc AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc, other
    FROM common JOIN sizes a ON a.doc = common.doc JOIN sizes b ON b.doc = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reached AS (
    SELECT doc, doc_id AS found FROM sizes
    UNION
    SELECT other, found FROM reached JOIN links USING (doc)
)
SELECT doc_id, n AS n_shingles, min(found) AS component_id
FROM sizes JOIN reached USING (doc) GROUP BY doc, doc_id, n"""
