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
), states AS (
    SELECT NULL::BIGINT AS change_id, 'export' AS op, TIMESTAMP '2025-01-01' AS valid_from, *
    FROM entities
    UNION ALL
    SELECT DISTINCT *
    FROM entity_changes
    WHERE entity_id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('insert', 'update', 'delete')
), versions AS (
    SELECT *, min(valid_from) OVER (
        PARTITION BY id ORDER BY change_id NULLS FIRST
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
    FROM states
)
SELECT id, valid_from, valid_to, change_id,
       valid_from <= '2025-01-08' AND coalesce(valid_to > '2025-01-08', true) AS at_cutover,
       type AS old_type, coalesce(final_type, type) AS type, name, path, parent_id, token,
       created_at, created_by, modified_at, modified_by, secured_ci
FROM versions LEFT JOIN moved ON start = type
WHERE op <> 'delete' AND (valid_to IS NULL OR valid_to > valid_from)
