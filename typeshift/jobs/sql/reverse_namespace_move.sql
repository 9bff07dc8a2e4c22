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
), there_and_back AS (
    SELECT step, old_value, new_value, true AS outward FROM steps
    UNION ALL
    SELECT 2 * max(step) OVER () + 1 - step, new_value, old_value, false FROM steps
), moving (start, step, outward, type) AS (
    SELECT DISTINCT type, 0::BIGINT, true, type FROM entities
    UNION ALL
    SELECT start, s.step, s.outward, CASE WHEN type = old_value THEN new_value ELSE type END
    FROM moving m JOIN there_and_back s ON s.step = m.step + 1
), moved AS (
    SELECT start AS original_type,
           arg_max(type, step) FILTER (outward) AS moved_type,
           arg_max(type, step) AS restored_type
    FROM moving
    GROUP BY start
)
SELECT id, moved.*
FROM entities JOIN moved ON original_type = type
WHERE restored_type <> original_type
