WITH RECURSIVE listed AS (
    SELECT unnest(actions) AS entry, generate_subscripts(actions, 1) AS place
    FROM (SELECT json_extract(body, '$.actions[*]') AS actions
          FROM mappings WHERE name = 'namespace_move')
), steps AS (
    SELECT row_number() OVER (
               ORDER BY coalesce((entry ->> 'order')::INTEGER, place), place) AS step,
           entry ->> '$.properties.oldValue' AS old_value,
           entry ->> '$.properties.newValue' AS new_value
    FROM listed
), moving (start, step, type) AS (
    SELECT DISTINCT old_value, 0::BIGINT, old_value FROM steps
    UNION ALL
    SELECT start, s.step, CASE WHEN type = old_value THEN new_value ELSE type END
    FROM moving m JOIN steps s ON s.step = m.step + 1
), moved AS (
    SELECT start, arg_max(type, step) AS final_type FROM moving GROUP BY start
), latest AS (
    SELECT *
    FROM entity_changes
    WHERE entity_id IS NOT NULL AND op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM entities WHERE id NOT IN (SELECT entity_id FROM latest)
    UNION ALL
    SELECT * EXCLUDE (change_id, op, changed_at) FROM latest WHERE op <> 'delete'
)
SELECT e.* REPLACE (coalesce(final_type, type) AS type)
FROM merged e LEFT JOIN moved ON start = type
