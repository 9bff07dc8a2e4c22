WITH uses AS (
    SELECT type, 'entity' AS source, NULL AS release_key FROM entities
    UNION ALL SELECT type, 'property', NULL
              FROM entity_properties p JOIN entities e ON e.id = p.entity_id
    UNION ALL SELECT type, 'configuration', NULL FROM configurations
    UNION ALL SELECT type, 'task', release_id::VARCHAR FROM tasks
    UNION ALL SELECT type, 'archived', release_id FROM archive_tasks
)
SELECT type,
       CASE WHEN contains(type, '.') THEN regexp_extract(type, '(?s)^(.*)\.', 1) END AS namespace,
       count(*) FILTER (source = 'entity') AS n_entities,
       count(*) FILTER (source = 'property') AS n_properties,
       count(*) FILTER (source = 'configuration') AS n_configurations,
       count(*) FILTER (source = 'task') AS n_tasks,
       count(DISTINCT release_key) FILTER (source = 'task') AS n_releases,
       count(*) FILTER (source = 'archived') AS n_archive_tasks,
       count(DISTINCT release_key) FILTER (source = 'archived') AS n_archive_releases
FROM uses
GROUP BY type
