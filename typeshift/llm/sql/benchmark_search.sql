WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf FROM terms WHERE NOT is_item
), totals AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), normalisers AS (
    SELECT doc_id, 75 + (25 * sum(tf) * n_documents) // n_terms AS m
    FROM postings, totals
    GROUP BY doc_id, n_documents, n_terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals
    GROUP BY term, n_documents
), scores AS (
    SELECT q.id AS item_id, doc_id,
           sum(q.tf * w * ((1000000000 * p.tf) // (1000 * p.tf + 12 * m)))::BIGINT AS score
    FROM terms q
    JOIN postings p USING (term)
    JOIN weights USING (term)
    JOIN normalisers USING (doc_id)
    WHERE q.is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
