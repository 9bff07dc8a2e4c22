SELECT release_id AS archive_id,
       (SELECT coalesce(max(release_id), -1) FROM releases)
           + row_number() OVER (ORDER BY release_id) AS new_id
FROM archive_releases
