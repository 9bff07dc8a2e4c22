SELECT task_id, release_id,
       CASE WHEN t.type = 'ferry.ShipTask' THEN 'barge.Ship' ELSE t.type END AS type,
       t.type IS NOT DISTINCT FROM 'ferry.ShipTask' AS altered
FROM tasks t
