WITH constants (place, name, string_value, boolean_value, integer_value, date_value) AS (
    VALUES (1, 'region', 'north', NULL, NULL, NULL),
           (2, 'checkPeer', NULL, false, NULL, NULL),
           (3, 'poolSize', NULL, NULL, 8, NULL),
           (4, 'reviewAt', NULL, NULL, NULL, TIMESTAMP '2025-03-01 17:30:00.250')
)
SELECT * FROM entity_properties
UNION ALL
SELECT (SELECT coalesce(max(id), -1) FROM entity_properties)
           + row_number() OVER (ORDER BY c.place, e.id),
       e.id, c.* EXCLUDE (place)
FROM entities e, constants c
WHERE e.type = 'kiln.Gateway'
