SELECT rule_id,
       CASE WHEN l.members IS NULL THEN 'BAD_JSON' WHEN bucket IS NULL THEN 'MISSING_FIELD'
            ELSE 'OK' END AS status,
       bucket, prefix, exclude_prefix, key_arn, kek_label, kek_version, excludes_all
FROM manifest_lines l LEFT JOIN rules USING (manifest, rule_id)
WHERE manifest = 'load'
