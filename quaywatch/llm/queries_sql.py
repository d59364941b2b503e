"""Brute-force DuckDB SQL reference implementations for some of the `queries`."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Covers the counts and base rules of `learned_quality_rules`. Learned rules have no fixed SQL form.
BASE_QUALITY_COUNTS = f"""
WITH split AS (
    SELECT doc_id, row_number() OVER () AS row, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '{_WORD_PATTERN}') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')]
               AS lines
    FROM documents
), windows AS (
    SELECT row, place, list(word) OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    QUALIFY len(five) = 5
), repeated AS (
    FROM windows QUALIFY count(*) OVER (PARTITION BY row, five) > 1
), covered AS (
    SELECT row, count(DISTINCT word) AS repeat_words
    FROM (SELECT row, unnest(range(place, place + 5)) AS word FROM repeated) GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row)
"""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           min(page_id) OVER (PARTITION BY payload) AS first_id,
           if(payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id, first_id, NULL)
               AS refers_to
    FROM (SELECT page_id, html FROM pages)
)
SELECT page_id, payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD_PATTERN}'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM placed QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""
