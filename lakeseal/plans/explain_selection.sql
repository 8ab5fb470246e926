WITH candidates AS (
    SELECT o.bucket, o.object_key, count(r.rule_id) AS bucket_rules,
           max(r.rule_id) FILTER (starts_with(o.object_key, r.prefix)) AS last_covering
    FROM stored_objects o LEFT JOIN rules r ON r.bucket = o.bucket AND r.manifest = 'rotation'
    GROUP BY ALL
)
SELECT bucket, object_key,
       CASE WHEN starts_with(object_key, 're-encrypted/') THEN 'PRIOR_OUTPUT'
            WHEN wins THEN 'SELECTED' WHEN last_covering IS NOT NULL THEN 'EXCLUDED'
            WHEN bucket_rules > 0 THEN 'OUTSIDE_PREFIXES' ELSE 'NO_RULE_FOR_BUCKET' END AS verdict,
       CASE verdict WHEN 'SELECTED' THEN rule_id WHEN 'EXCLUDED' THEN last_covering END AS rule_id
FROM candidates
LEFT JOIN (SELECT * FROM matches WHERE manifest = 'rotation' AND wins) USING (bucket, object_key)
