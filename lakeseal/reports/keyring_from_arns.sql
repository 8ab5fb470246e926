WITH labels AS (
    SELECT kek_label, kek_version, count(*) AS rule_count, min(arn_key) AS first_key,
           CASE WHEN bool_or(arn_key IS NULL) THEN 'BAD_ARN'
                WHEN count(DISTINCT arn_key) > 1 THEN 'CONFLICT' ELSE 'OK' END AS status
    FROM rules WHERE manifest = 'load' GROUP BY kek_label, kek_version
)
SELECT kek_label, kek_version, rule_count, status,
       CASE WHEN status = 'OK' THEN strlen(first_key)::INT END AS key_length,
       CASE WHEN status = 'OK' THEN sha256(first_key) END AS key_sha256
FROM labels
