SELECT p.*
FROM entity_properties p LEFT JOIN entities e ON e.id = p.entity_id
WHERE (e.type = 'kiln.App' AND p.name = 'legacyRoute') IS NOT TRUE
