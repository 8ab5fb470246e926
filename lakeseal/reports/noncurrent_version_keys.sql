SELECT bucket, kek_label, kek_version, count(*) AS versions, count(DISTINCT object_key) AS objects,
       coalesce(sum(size), 0)::BIGINT AS bytes,
       count(DISTINCT object_key) FILTER (is_deleted) AS deleted_objects,
       max(last_modified) AS newest_write, key_bytes IS NOT NULL AS key_usable
FROM (
    SELECT *, bool_or(is_latest AND is_delete_marker) OVER (PARTITION BY bucket, object_key)
               AS is_deleted
    FROM feed
)
LEFT JOIN usable_keys USING (kek_label, kek_version)
WHERE NOT is_latest AND NOT is_delete_marker AND kek_label IS NOT NULL
GROUP BY ALL
