WITH published AS (
    SELECT revision, kek_label, kek_version,
           min(revision) OVER (PARTITION BY kek_label, kek_version) AS born
    FROM listed_keys WHERE status = 'OK'
), puts AS (
    SELECT *, (SELECT max(revision) FROM secrets_documents d WHERE d.published_at <= last_modified)
               AS revision
    FROM feed WHERE NOT is_delete_marker AND kek_label IS NOT NULL
)
SELECT bucket, kek_label, kek_version, if(born IS NULL, 'UNPUBLISHED', 'SUPERSEDED') AS finding,
       count(*) AS writes, count(DISTINCT object_key) AS objects,
       min(last_modified) AS first_write, max(last_modified) AS last_write
FROM puts LEFT JOIN published used USING (revision, kek_label, kek_version)
WHERE born IS NULL OR EXISTS (
    SELECT 1 FROM published other
    WHERE other.revision = used.revision AND other.kek_label = used.kek_label
      AND other.born > used.born
)
GROUP BY ALL
