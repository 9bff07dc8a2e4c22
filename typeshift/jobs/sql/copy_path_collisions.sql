WITH clones AS (
    SELECT id AS source_id, path || '-v2' AS new_path, count(*) OVER (PARTITION BY path) AS n_clones
    FROM entities
    WHERE type = 'kiln.Gateway' AND path IS NOT NULL
)
SELECT source_id, new_path, count(e.id) AS n_existing, min(e.id) AS first_existing_id, n_clones
FROM clones LEFT JOIN entities e ON e.path = new_path
GROUP BY source_id, new_path, n_clones
HAVING count(e.id) > 0 OR n_clones > 1
