SELECT * FROM entity_properties
UNION ALL
SELECT (SELECT coalesce(max(id), -1) FROM entity_properties) + row_number() OVER (ORDER BY e.id),
       e.id, 'memoryMb', NULL, NULL, 512, NULL
FROM entities e
WHERE e.type = 'kiln.App'
  AND NOT EXISTS (
      SELECT 1 FROM entity_properties p WHERE p.entity_id = e.id AND p.name = 'memoryMb')
