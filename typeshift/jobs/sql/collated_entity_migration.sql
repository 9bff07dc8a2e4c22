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
    SELECT DISTINCT type, 0::BIGINT, type FROM entities
    UNION ALL
    SELECT start, s.step,
           if(lower(rtrim(type, ' ')) = lower(rtrim(old_value, ' ')), new_value, type)
    FROM moving m JOIN steps s ON s.step = m.step + 1
), moved AS (
    SELECT start, arg_max(type, step) AS final_type FROM moving GROUP BY start
)
SELECT e.* REPLACE (coalesce(final_type, type) AS type)
FROM entities e LEFT JOIN moved ON start = type
