WITH missed AS (
    SELECT o.*, EXISTS (
               SELECT 1 FROM rules r
               WHERE r.manifest = o.manifest AND r.bucket = o.bucket
                 AND starts_with(o.object_key, r.prefix)
           ) AS in_prefix
    FROM (SELECT *, if(sealed, 'rotation', 'load') AS manifest FROM store) o
    ANTI JOIN matches USING (manifest, version_id)
    WHERE NOT starts_with(object_key, 're-encrypted/')
)
SELECT bucket, regexp_extract(object_key, '^[^/]*/') AS top_folder,
       if(sealed, 'NOT_ROTATED', 'NOT_ENCRYPTED') AS gap, count(*) AS objects,
       sum(size)::BIGINT AS bytes, count(*) FILTER (in_prefix) AS excluded,
       min(object_key) AS first_key, min(last_modified) AS oldest_write
FROM missed
GROUP BY ALL
