WITH RECURSIVE doomed AS (
    SELECT id, type, 0 AS distance, id AS agent_id FROM entities WHERE type = 'attic.Agent'
    UNION ALL
    SELECT e.id, e.type, distance + 1, agent_id
    FROM entities e JOIN doomed d ON e.parent_id = d.id
    WHERE e.type IS DISTINCT FROM 'attic.Agent'
)
SELECT *, (SELECT count(*) FROM entity_properties p WHERE p.entity_id = d.id) AS n_properties
FROM doomed d
