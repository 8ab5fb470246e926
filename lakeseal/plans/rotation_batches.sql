SELECT bucket, (bytes_before // 16384)::BIGINT AS batch_no, min(object_key) AS first_key,
       max(object_key) AS last_key, count(*) AS objects, sum(size)::BIGINT AS bytes
FROM (
    SELECT *, sum(size) OVER (PARTITION BY bucket ORDER BY object_key) - size AS bytes_before
    FROM matches WHERE manifest = 'rotation' AND wins
)
GROUP BY ALL
