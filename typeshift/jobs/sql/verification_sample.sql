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
)
SELECT type AS old_type,
       (row_number() OVER (
           PARTITION BY type ORDER BY modified_at DESC NULLS LAST, id))::INTEGER AS rank,
       final_type AS new_type, id, path, modified_at,
       count(*) OVER (PARTITION BY type) AS n_migrated
FROM entities JOIN moved ON start = type
WHERE final_type <> type
QUALIFY rank <= 5
