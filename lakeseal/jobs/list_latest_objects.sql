SELECT bucket, object_key, version_id, last_modified, size,
       count(*) OVER (PARTITION BY bucket, object_key) AS versions
FROM feed
QUALIFY is_latest AND NOT is_delete_marker
