SELECT * REPLACE (CASE WHEN type = 'kiln.App' THEN 'kilnOld.App' ELSE type END AS type)
FROM entities
