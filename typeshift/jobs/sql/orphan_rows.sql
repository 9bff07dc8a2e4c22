WITH refs (table_name, column_name, referred, missing_key) AS (
    SELECT 'entities', 'parent_id', 'entity', parent_id::VARCHAR
    FROM entities WHERE parent_id IS NOT NULL
    UNION ALL
    SELECT 'entities', 'secured_ci', 'entity', secured_ci::VARCHAR
    FROM entities WHERE secured_ci IS NOT NULL
    UNION ALL
    SELECT 'entity_properties', 'entity_id', 'entity', entity_id::VARCHAR FROM entity_properties
    UNION ALL SELECT 'tasks', 'release_id', 'release', release_id::VARCHAR FROM tasks
    UNION ALL SELECT 'task_backups', 'release_id', 'release', release_id::VARCHAR FROM task_backups
    UNION ALL SELECT 'archive_tasks', 'release_id', 'archived', release_id FROM archive_tasks
), known (referred, known_key) AS (
    SELECT 'entity', id::VARCHAR FROM entities
    UNION ALL SELECT 'release', release_id::VARCHAR FROM releases
    UNION ALL SELECT 'archived', release_id FROM archive_releases
)
SELECT table_name, column_name, missing_key, count(*) AS n_rows
FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.referred = r.referred AND known_key = missing_key)
GROUP BY ALL
