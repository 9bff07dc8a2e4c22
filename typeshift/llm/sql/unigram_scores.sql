WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens GROUP BY token
)
SELECT
    doc_id,
    count(*) AS n_tokens,
    sum(log10((c + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens JOIN counts USING (token)
GROUP BY doc_id
