SELECT bucket, object_key,
       CASE WHEN l.version_id IS NULL THEN 'NOT_LISTED' WHEN l.is_delete_marker THEN 'LISTED_DELETED'
            WHEN s.version_id IS NULL THEN 'NOT_STORED'
            WHEN s.version_id != l.version_id THEN 'OTHER_VERSION'
            WHEN s.size IS DISTINCT FROM l.size THEN 'OTHER_SIZE' END AS finding,
       s.version_id AS stored_version_id, s.size AS stored_size,
       l.version_id AS listed_version_id, l.size AS listed_size
FROM stored_objects s FULL JOIN (SELECT * FROM feed WHERE is_latest) l USING (bucket, object_key)
WHERE finding IS NOT NULL AND (s.version_id IS NOT NULL OR NOT l.is_delete_marker)
