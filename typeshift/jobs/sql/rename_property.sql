SELECT p.* REPLACE (
    CASE WHEN e.type = 'core.Dictionary' AND p.name = 'entry' THEN 'entries'
         ELSE p.name END AS name)
FROM entity_properties p LEFT JOIN entities e ON e.id = p.entity_id
