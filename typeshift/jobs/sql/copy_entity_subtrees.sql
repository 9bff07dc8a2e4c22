WITH RECURSIVE copied (source_id, type, name, path, parent_id) AS (
    SELECT id, 'kiln.GatewayNext', name || '-v2', path || '-v2', parent_id
    FROM entities
    WHERE type = 'kiln.Gateway'
    UNION ALL
    SELECT e.id, e.type, e.name, c.path || '/' || e.name, e.parent_id
    FROM entities e JOIN copied c ON e.parent_id = c.source_id
    WHERE e.type IS DISTINCT FROM 'kiln.Gateway'
), clones AS (
    SELECT (SELECT max(id) FROM entities) + row_number() OVER (ORDER BY source_id) AS id, *
    FROM copied
)
SELECT c.* REPLACE (coalesce(parent.id, c.parent_id) AS parent_id)
FROM clones c LEFT JOIN clones parent ON parent.source_id = c.parent_id
