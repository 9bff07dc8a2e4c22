WITH latest AS (
    SELECT *
    FROM entity_changes
    WHERE entity_id IS NOT NULL AND op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id
FROM entities
WHERE id NOT IN (SELECT entity_id FROM latest)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at), change_id FROM latest WHERE op <> 'delete'
