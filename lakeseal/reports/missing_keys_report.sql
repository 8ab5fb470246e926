WITH needs AS (
    SELECT 'OLD' AS needed_as, kek_label, kek_version, bucket, size, rule_id
    FROM matches WHERE wins AND manifest = 'rotation' AND kek_label IS NOT NULL
    UNION ALL
    SELECT 'NEW', target_label, rule_version, bucket, size, rule_id
    FROM matches WHERE wins AND manifest = 'rotation' AND kek_label IS NOT NULL
    UNION ALL
    SELECT 'LOAD', rule_label, rule_version, bucket, size, rule_id
    FROM matches WHERE wins AND manifest = 'load' AND awaits_load
)
SELECT needed_as, kek_label, kek_version, if(status IS NULL, 'ABSENT', 'UNUSABLE') AS reason,
       count(*) AS objects, sum(size)::BIGINT AS bytes, count(DISTINCT bucket) AS buckets,
       min(rule_id) AS first_rule_id
FROM needs LEFT JOIN ring USING (kek_label, kek_version)
WHERE status IS DISTINCT FROM 'OK'
GROUP BY ALL
