WITH rotated AS (
    SELECT * FROM matches WHERE manifest = 'rotation' AND wins AND kek_label IS NOT NULL
), losses AS (
    SELECT bucket, 'user_metadata' AS kind, entry.key AS name, entry.value AS lost
    FROM (SELECT bucket, unnest(map_entries(user_metadata)) AS entry FROM rotated)
    WHERE entry.key != 'x-amz-matdesc'
    UNION ALL
    SELECT bucket, 'content_type', content_type, content_type
    FROM rotated WHERE content_type != 'application/octet-stream'
)
SELECT bucket, kind, name, count(*) AS objects, count(DISTINCT lost) AS distinct_values,
       coalesce(sum(strlen(lost)), 0)::BIGINT AS value_bytes
FROM losses
GROUP BY ALL
