SELECT m.bucket, m.object_key, m.rule_id, m.size, 're-encrypted/' || m.object_key AS dest_key,
       m.kek_label AS old_label, m.kek_version AS old_version,
       m.target_label AS new_label, m.rule_version AS new_version,
       CASE WHEN m.kek_label IS NULL THEN 'NO_DESCRIPTOR'
            WHEN source.key_bytes IS NULL THEN 'MISSING_OLD_KEY'
            WHEN target.key_bytes IS NULL THEN 'MISSING_NEW_KEY' ELSE 'READY' END AS status,
       c.bucket IS NOT NULL AS overwrites,
       coalesce(source.key_bytes = target.key_bytes, false) AS same_secret
FROM matches m
LEFT JOIN usable_keys source USING (kek_label, kek_version)
LEFT JOIN usable_keys target ON target.kek_label = m.target_label AND target.kek_version = m.rule_version
LEFT JOIN stored_objects c ON c.bucket = m.bucket AND c.object_key = 're-encrypted/' || m.object_key
WHERE m.manifest = 'rotation' AND m.wins
