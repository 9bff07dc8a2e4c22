WITH typed AS (
    SELECT e.type, e.n_of_type, p.*,
           count(string_value) OVER (PARTITION BY e.type, p.name, string_value) AS n_same_text
    FROM entity_properties p
    JOIN (SELECT id, type, count(*) OVER (PARTITION BY type) AS n_of_type FROM entities) e
      ON e.id = p.entity_id
)
SELECT type, name, count(*) AS n_rows,
       count(DISTINCT entity_id) AS n_entities,
       count(DISTINCT entity_id) / max(n_of_type) AS coverage,
       count(string_value) AS n_string,
       count(boolean_value) AS n_boolean,
       count(integer_value) AS n_integer,
       count(date_value) AS n_date,
       count(*) FILTER (string_value IS NULL AND boolean_value IS NULL
                        AND integer_value IS NULL AND date_value IS NULL) AS n_empty,
       first(string_value ORDER BY n_same_text DESC, string_value) AS top_string
FROM typed
GROUP BY type, name
