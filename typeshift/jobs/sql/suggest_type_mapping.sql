WITH retired AS (
    SELECT id, type, count(*) OVER (PARTITION BY type) AS n_of_type
    FROM entities
    WHERE type IS NOT NULL AND type NOT IN (SELECT type FROM plugin_types WHERE category = 'entity')
), usual AS (
    SELECT r.type, p.name
    FROM retired r JOIN entity_properties p ON p.entity_id = r.id
    WHERE p.name IS NOT NULL
    GROUP BY r.type, p.name
    HAVING 2 * count(DISTINCT r.id) >= max(n_of_type)
), offered AS (
    SELECT DISTINCT type, d.name AS name
    FROM (SELECT type, unnest(declared) AS d FROM plugin_types WHERE category = 'entity')
    WHERE d.name IS NOT NULL
), scored AS (
    SELECT u.type AS old_type, o.type AS new_type, count(*)::INTEGER AS n_shared,
           count(*) / (max(u.n) + max(o.n) - count(*)) AS similarity
    FROM (SELECT *, count(*) OVER (PARTITION BY type) AS n FROM usual) u
    JOIN (SELECT *, count(*) OVER (PARTITION BY type) AS n FROM offered) o USING (name)
    GROUP BY u.type, o.type
)
SELECT old_type,
       (row_number() OVER (
           PARTITION BY old_type ORDER BY similarity DESC, new_type))::INTEGER AS rank,
       new_type, n_shared, similarity
FROM scored
QUALIFY rank <= 3
