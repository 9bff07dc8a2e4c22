SELECT release_id, count(*) AS n_indexed, any_value(octet_length(content)) AS content_bytes
FROM releases JOIN tasks USING (release_id)
WHERE type = 'ferry.ShipTask'
GROUP BY release_id
