SELECT id, type AS old_type,
       CASE type
           WHEN 'kiln.App' THEN 'kilnOld.App'
           WHEN 'tmp.Swap' THEN 'kilnOld.App'
           WHEN 'kilnOld.App' THEN 'kiln.App'
           WHEN 'web.Route' THEN 'web.Endpoint'
           WHEN 'web.Listener' THEN 'web.Endpoint'
           WHEN 'vat.Change' THEN 'vat.Patch'
           WHEN 'vat.Script' THEN 'vat.Change'
           ELSE type
       END AS type
FROM entities
