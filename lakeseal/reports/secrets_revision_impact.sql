WITH documents AS (
    SELECT revision, published_at, lag(revision) OVER (ORDER BY revision) AS previous
    FROM secrets_documents
), present AS (
    SELECT revision, kek_label, kek_version, key_bytes FROM listed_keys WHERE status = 'OK'
), earlier AS (
    SELECT d.revision, kek_label, kek_version, key_bytes
    FROM documents d JOIN present p ON p.revision = d.previous
), changes AS (
    SELECT revision, kek_label, kek_version,
           CASE WHEN earlier.key_bytes IS NULL THEN 'ADDED'
                WHEN present.key_bytes IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change
    FROM present FULL JOIN earlier USING (revision, kek_label, kek_version)
    WHERE present.key_bytes IS DISTINCT FROM earlier.key_bytes
)
SELECT revision, kek_label, kek_version, change, count(version_id) AS objects,
       coalesce(sum(size), 0)::BIGINT AS bytes,
       count(*) FILTER (last_modified < published_at) AS written_before
FROM changes JOIN documents USING (revision) LEFT JOIN store USING (kek_label, kek_version)
GROUP BY ALL
