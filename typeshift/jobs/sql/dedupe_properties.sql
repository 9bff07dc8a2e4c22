SELECT *, CASE WHEN entity_id IS NULL THEN 0 ELSE count(*) OVER copies - 1 END AS n_removed
FROM entity_properties
WINDOW copies AS (
    PARTITION BY entity_id, name, string_value, boolean_value, integer_value, date_value)
QUALIFY entity_id IS NULL OR id = min(id) OVER copies
