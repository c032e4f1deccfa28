"""DuckDB SQL reference implementations of the exact corpus jobs, used to validate them independently."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT 'item' AS kind, item_id AS id, text FROM benchmark UNION ALL SELECT 'doc', doc_id, text FROM documents),
words AS MATERIALIZED (
    SELECT row_number() OVER () AS key, kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts),
widths AS (SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE kind = 'item' AND len(w) > 0),
windows AS (
    SELECT key, kind, id, width, unnest(range(1, len(w) - width + 2)) AS place,
           unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS phrase
    FROM words JOIN widths ON kind = 'doc' OR width = least(len(w), 10)),
hits AS (
    SELECT doc.key, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE doc.kind = 'doc' AND item.kind = 'item')
SELECT id AS doc_id, len(w) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM words LEFT JOIN hits USING (key) WHERE kind = 'doc' GROUP BY key, id, len(w)
"""

SEARCH_DOCUMENTS = r"""
WITH texts AS (
    SELECT 'item' AS kind, item_id AS id, 0 AS key, text FROM benchmark
    UNION ALL SELECT 'doc', doc_id, row_number() OVER (), text FROM documents),
postings AS MATERIALIZED (
    SELECT kind, id, key, term, count(*) AS tf
    FROM (SELECT kind, id, key, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL),
indexed AS MATERIALIZED (
    SELECT *, sum(tf) OVER (PARTITION BY key) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM postings WHERE kind = 'doc'),
corpus AS (SELECT count(DISTINCT key) AS n_docs, sum(tf) AS n_terms FROM indexed),
scores AS (
    SELECT item.id AS item_id, doc.id AS doc_id,
           sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * doc.tf // (1000 * doc.tf + 20 * (50 + 50 * n * n_docs // n_terms))))::BIGINT AS score
    FROM postings AS item JOIN indexed AS doc USING (term), corpus
    WHERE item.kind = 'item' GROUP BY item.id, doc.id, doc.key)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
