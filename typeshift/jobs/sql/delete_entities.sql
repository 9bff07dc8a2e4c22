SELECT 'entities' AS table_name, id, name, type, parent_id
FROM entities
WHERE type IS DISTINCT FROM 'attic.Agent'
UNION ALL BY NAME
SELECT 'entity_properties' AS table_name, id, name, entity_id
FROM entity_properties p
WHERE NOT EXISTS (SELECT 1 FROM entities e WHERE e.id = p.entity_id AND e.type = 'attic.Agent')
