SELECT p.* REPLACE (
    CASE WHEN e.type = 'core.Dictionary' AND p.name = 'entry' THEN 'entries'
         WHEN e.type = 'kiln.BundleModule' AND p.name = 'space' THEN 'spaceName'
         ELSE p.name END AS name)
FROM entity_properties p LEFT JOIN entities e ON e.id = p.entity_id
WHERE (e.type = 'attic.Agent' OR (e.type = 'kiln.App' AND p.name = 'legacyRoute')) IS NOT TRUE
