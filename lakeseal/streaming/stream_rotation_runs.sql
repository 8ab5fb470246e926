WITH puts AS (
    SELECT *, last_modified > lag(last_modified) OVER (PARTITION BY bucket ORDER BY last_modified)
                              + INTERVAL 30 MINUTE AS after_pause
    FROM feed WHERE NOT is_delete_marker AND starts_with(object_key, 're-encrypted/')
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY bucket ORDER BY last_modified) AS run_no
    FROM puts
)
SELECT bucket, min(last_modified) AS run_start, max(last_modified) AS run_end, count(*) AS copies,
       coalesce(sum(size), 0)::BIGINT AS bytes,
       count(DISTINCT [kek_label, kek_version]) FILTER (kek_label IS NOT NULL) AS target_keys
FROM numbered
GROUP BY bucket, run_no
