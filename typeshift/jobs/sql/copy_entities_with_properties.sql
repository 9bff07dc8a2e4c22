WITH clones AS (
    SELECT (SELECT max(id) FROM entities) + row_number() OVER (ORDER BY e.id) AS id,
           e.id AS source_id, name || '-v2' AS name, 'core.Vault' AS type, path || '-v2' AS path
    FROM entities e
    WHERE e.type = 'core.Dictionary'
)
SELECT 'entities' AS table_name, * FROM clones
UNION ALL BY NAME
SELECT 'entity_properties' AS table_name,
       (SELECT max(id) FROM entity_properties) + row_number() OVER (ORDER BY p.id) AS id,
       p.id AS source_id, p.name, c.id AS entity_id,
       string_value, boolean_value, integer_value, date_value
FROM entity_properties p JOIN clones c ON p.entity_id = c.source_id
