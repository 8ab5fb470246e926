WITH present_then AS (
    SELECT * FROM feed WHERE last_modified <= TIMESTAMP '2025-06-01 00:00:00'
    QUALIFY NOT is_delete_marker AND row_number() OVER (
        PARTITION BY bucket, object_key ORDER BY last_modified DESC, version_id DESC
    ) = 1
)
SELECT bucket, object_key, if(t.version_id IS NULL, 'DELETE', 'RESTORE') AS action,
       n.version_id AS current_version_id, t.version_id AS restore_version_id,
       t.kek_label, t.kek_version,
       CASE WHEN t.kek_label IS NOT NULL THEN k.key_bytes IS NOT NULL END AS key_usable
FROM feed n
LEFT JOIN present_then t USING (bucket, object_key)
LEFT JOIN usable_keys k ON k.kek_label = t.kek_label AND k.kek_version = t.kek_version
WHERE n.is_latest AND coalesce(t.version_id != n.version_id, NOT n.is_delete_marker)
