WITH mapped AS (
    SELECT DISTINCT lower(entry ->> 'type') AS target, entry ->> '$.properties.oldValue' AS type
    FROM (SELECT unnest(json_extract(body, '$.actions[*]')) AS entry
          FROM mappings WHERE name = 'plugin_replace')
), stored AS (
    SELECT 'configurations' AS table_name, 'ci' AS target, type FROM configurations
    UNION ALL SELECT 'tasks', 'task', type FROM tasks
    UNION ALL SELECT 'archive_tasks', 'task', type FROM archive_tasks
)
SELECT table_name, s.type, m.type AS mapped_type, count(*) AS n_rows
FROM stored s
JOIN mapped m
  ON m.target = s.target AND lower(m.type) = lower(regexp_replace(s.type, '^\s+|\s+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM mapped hit WHERE hit.target = s.target AND hit.type = s.type)
GROUP BY ALL
