SELECT bucket, last_modified::DATE AS day, count(*) FILTER (is_put) AS puts,
       count(*) FILTER (NOT is_put) AS deletes,
       coalesce(sum(size) FILTER (is_put), 0)::BIGINT AS put_bytes,
       count(*) FILTER (is_put AND starts_with(object_key, 're-encrypted/')) AS rotation_puts,
       count(*) FILTER (is_put AND starts_with(object_key, 'encrypted/')) AS load_puts,
       count(*) FILTER (published_at > last_modified + INTERVAL 1 HOUR) AS late_versions
FROM (SELECT *, NOT is_delete_marker AS is_put FROM feed)
GROUP BY ALL
