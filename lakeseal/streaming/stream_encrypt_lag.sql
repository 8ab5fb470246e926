WITH plain AS (
    SELECT * FROM feed p
    WHERE NOT is_delete_marker AND key_descriptor IS NULL
      AND NOT starts_with(object_key, 'encrypted/')
      AND EXISTS (
          SELECT 1 FROM rules r
          WHERE r.manifest = 'load' AND r.bucket = p.bucket AND starts_with(object_key, r.prefix)
            AND NOT coalesce(starts_with(object_key, r.exclude_prefix), false)
      )
)
SELECT p.version_id, p.bucket, p.object_key, p.last_modified, c.version_id AS copy_version_id,
       (epoch_us(c.last_modified) - epoch_us(p.last_modified)) // 1000000 AS lag_seconds,
       CASE WHEN c.version_id IS NOT NULL THEN 'ENCRYPTED'
            WHEN (SELECT max(last_modified) FROM feed) > p.last_modified + INTERVAL 24 HOUR
            THEN 'OVERDUE' ELSE 'PENDING' END AS state
FROM plain p
LEFT JOIN feed c
       ON c.bucket = p.bucket AND c.object_key = 'encrypted/' || p.object_key
      AND NOT c.is_delete_marker
      AND c.last_modified BETWEEN p.last_modified AND p.last_modified + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY p.version_id ORDER BY c.last_modified, c.version_id) = 1
