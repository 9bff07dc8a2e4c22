WITH listed AS (
    SELECT unnest(actions) AS entry, generate_subscripts(actions, 1) AS place
    FROM (SELECT json_extract(body, '$.actions[*]') AS actions
          FROM mappings WHERE name = 'plugin_replace')
), steps AS (
    SELECT row_number() OVER (
               ORDER BY coalesce((entry ->> 'order')::INTEGER, place), place) AS step,
           lower(entry ->> 'type') AS target,
           entry ->> '$.properties.oldValue' AS old_value,
           entry ->> '$.properties.newValue' AS new_value
    FROM listed
)
SELECT step::INTEGER AS step, target, old_value AS old_type, new_value AS new_type,
       CASE WHEN target = 'ci' THEN (SELECT count(*) FROM configurations WHERE type = old_value)
            ELSE (SELECT count(*) FROM tasks WHERE type = old_value)
       END AS rows_matched
FROM steps
