WITH listed AS (
    SELECT unnest(actions) AS entry, generate_subscripts(actions, 1) AS place
    FROM (SELECT json_extract(body, '$.actions[*]') AS actions
          FROM mappings WHERE name = 'plugin_upgrade')
), steps AS (
    SELECT row_number() OVER (
               ORDER BY coalesce((entry ->> 'order')::INTEGER, place), place) AS step,
           lower(entry ->> 'action') AS verb,
           lower(entry ->> 'type') AS target,
           entry ->> 'message' AS message,
           entry ->> '$.properties.ciName' AS ci_name,
           entry ->> '$.properties.oldValue' AS old_value,
           entry ->> '$.properties.propertyName' AS property_name
    FROM listed
)
SELECT step::INTEGER AS step, verb, target,
       CASE WHEN target = 'ci_property' AND verb <> 'create' THEN (
                SELECT count(*) FROM entity_properties p JOIN entities e ON e.id = p.entity_id
                WHERE e.type = ci_name AND p.name = if(verb = 'update', old_value, property_name))
            ELSE (
                SELECT count(*) FROM entities e
                WHERE e.type = if(verb IN ('update', 'copy'), old_value, ci_name))
       END AS rows_matched,
       message
FROM steps
