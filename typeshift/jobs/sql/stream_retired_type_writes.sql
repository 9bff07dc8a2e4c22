SELECT date_trunc('hour', changed_at) AS hour_start, type,
       count(DISTINCT change_id) FILTER (op = 'insert') AS n_inserts,
       count(DISTINCT change_id) FILTER (op = 'update') AS n_updates,
       max(change_id) AS last_change_id
FROM entity_changes
WHERE op IN ('insert', 'update') AND changed_at IS NOT NULL AND type IS NOT NULL
  AND type NOT IN (SELECT type FROM plugin_types WHERE category = 'entity')
GROUP BY ALL
