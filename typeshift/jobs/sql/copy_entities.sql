SELECT * FROM entities
UNION ALL
SELECT * REPLACE (
    (SELECT max(id) FROM entities) + row_number() OVER (ORDER BY id) AS id,
    'kiln.GatewayNext' AS type,
    name || '-v2' AS name,
    path || '-v2' AS path)
FROM entities
WHERE type = 'kiln.Gateway'
