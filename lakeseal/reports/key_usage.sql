WITH used AS (
    SELECT kek_label, kek_version, count(*) AS objects, sum(size) AS bytes,
           count(DISTINCT bucket) AS buckets, min(last_modified) AS oldest_write,
           max(last_modified) AS newest_write
    FROM store WHERE kek_label IS NOT NULL GROUP BY ALL
), ages AS (
    SELECT kek_label, kek_version, min(published_at) AS first_published
    FROM listed_keys WHERE status = 'OK' GROUP BY ALL
)
SELECT kek_label, kek_version,
       CASE WHEN status IS NULL THEN 'ABSENT' WHEN status = 'OK' THEN 'USABLE' ELSE 'UNUSABLE' END
           AS state,
       first_published, coalesce(objects, 0) AS objects, coalesce(bytes, 0)::BIGINT AS bytes,
       coalesce(buckets, 0) AS buckets, oldest_write, newest_write
FROM used
FULL JOIN ring USING (kek_label, kek_version)
LEFT JOIN ages USING (kek_label, kek_version)
