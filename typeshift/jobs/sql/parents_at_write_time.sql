WITH writes AS (
    SELECT DISTINCT *
    FROM entity_changes
    WHERE entity_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('insert', 'update', 'delete')
), states AS (
    SELECT id, NULL::BIGINT AS change_id, 'export' AS op, TIMESTAMP '2025-01-01' AS since, type, path
    FROM entities
    UNION ALL
    SELECT entity_id, change_id, op, changed_at, type, path FROM writes
)
SELECT w.change_id, w.entity_id, w.changed_at, w.parent_id,
       coalesce(p.op <> 'delete', false) AS parent_existed,
       if(parent_existed, p.type, NULL) AS parent_type,
       if(parent_existed, p.path, NULL) AS parent_path
FROM writes w LEFT JOIN states p ON p.id = w.parent_id AND p.since <= w.changed_at
WHERE w.op <> 'delete' AND w.parent_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY w.change_id ORDER BY p.change_id DESC NULLS LAST) = 1
