-- Each benchmark item's fifty highest-scoring documents, by BM25 in integers.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, sum(tf) AS length FROM postings
), impacts AS (
    SELECT doc_id, term, tf,
        floor(1000 * ln((SELECT 2 * size + 2 FROM corpus) / (2 * df + 1)))::BIGINT AS weight,
        50 + (50 * n * (SELECT size FROM corpus)) // (SELECT length FROM corpus) AS m
    FROM postings
), scores AS (
    SELECT id AS item_id, doc_id,
        sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN impacts USING (term)
    GROUP BY id, doc_id
)
SELECT item_id, (row_number() OVER best_first)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
WINDOW best_first AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 50
