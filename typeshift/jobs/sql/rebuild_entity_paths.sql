WITH RECURSIVE rooted AS (
    SELECT id, id AS root_id, 0 AS depth, '/' || name AS new_path
    FROM entities
    WHERE parent_id IS NULL
    UNION ALL
    SELECT e.id, root_id, depth + 1, new_path || '/' || e.name
    FROM entities e JOIN rooted r ON e.parent_id = r.id
), lost AS (
    SELECT id FROM entities WHERE parent_id NOT IN (SELECT id FROM entities)
    UNION ALL
    SELECT e.id FROM entities e JOIN lost l ON e.parent_id = l.id
)
SELECT e.id,
       CASE WHEN r.id IS NOT NULL THEN 'rooted'
            WHEN l.id IS NOT NULL THEN 'lost'
            ELSE 'loop' END AS status,
       root_id, depth, new_path,
       CASE WHEN new_path IS NOT NULL THEN e.path IS DISTINCT FROM new_path END AS stale
FROM entities e LEFT JOIN rooted r ON r.id = e.id LEFT JOIN lost l ON l.id = e.id
