SELECT bucket, kek_label, kek_version, count(*) AS live_objects,
       coalesce(sum(size), 0)::BIGINT AS live_bytes
FROM feed
WHERE is_latest AND NOT is_delete_marker AND kek_label IS NOT NULL
GROUP BY ALL
