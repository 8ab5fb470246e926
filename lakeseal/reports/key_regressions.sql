WITH puts AS (
    SELECT * FROM feed
    LEFT JOIN (
        SELECT kek_label, kek_version, min(revision) AS born
        FROM listed_keys WHERE status = 'OK' GROUP BY ALL
    ) USING (kek_label, kek_version)
    WHERE NOT is_delete_marker
)
SELECT bucket, object_key,
       CASE WHEN n.kek_label IS NULL THEN 'NO_DESCRIPTOR' WHEN n.born IS NULL THEN 'UNPUBLISHED_KEY'
            ELSE 'OLDER_KEY' END AS finding,
       n.version_id, n.kek_label, n.kek_version, b.version_id AS best_version_id,
       b.kek_label AS best_kek_label, b.kek_version AS best_kek_version
FROM puts n JOIN puts b USING (bucket, object_key)
WHERE n.is_latest AND b.born IS NOT NULL AND (n.born IS NULL OR n.born < b.born)
QUALIFY row_number() OVER (
    PARTITION BY bucket, object_key ORDER BY b.born DESC, b.last_modified DESC, b.version_id DESC
) = 1
