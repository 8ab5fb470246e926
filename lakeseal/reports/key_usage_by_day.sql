WITH stays AS (
    SELECT kek_label, kek_version, coalesce(size, 0) AS size, last_modified::DATE AS first_day,
           lead(last_modified::DATE) OVER (
               PARTITION BY bucket, object_key ORDER BY last_modified, version_id
           ) AS gone_day
    FROM feed
    QUALIFY NOT is_delete_marker AND kek_label IS NOT NULL
), days AS (
    SELECT kek_label, kek_version, day, sum(step) AS objects, sum(step * size) AS bytes
    FROM (SELECT *, first_day AS day, 1 AS step FROM stays
          UNION ALL SELECT *, gone_day, -1 FROM stays WHERE gone_day IS NOT NULL)
    GROUP BY ALL
)
SELECT kek_label, kek_version, day, (sum(objects) OVER so_far)::BIGINT AS live_objects,
       (sum(bytes) OVER so_far)::BIGINT AS live_bytes, objects::BIGINT AS object_change
FROM days
WHERE objects != 0 OR bytes != 0
WINDOW so_far AS (PARTITION BY kek_label, kek_version ORDER BY day)
