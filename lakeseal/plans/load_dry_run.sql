SELECT r.rule_id, count(m.wins) AS matched, count(*) FILTER (wins) AS selected,
       count(*) FILTER (wins AND starts_with(m.object_key, 'encrypted/')) AS own_outputs,
       count(*) FILTER (wins AND sealed AND NOT starts_with(m.object_key, 'encrypted/')) AS already_sealed,
       count(*) FILTER (wins AND awaits_load) AS loadable,
       coalesce(sum(m.size) FILTER (wins AND awaits_load), 0)::BIGINT AS loadable_bytes,
       count(c.bucket) FILTER (wins AND awaits_load) AS overwrites,
       bool_or(k.key_bytes IS NOT NULL) AS ring_key_usable,
       bool_or(r.arn_key IS NOT NULL) AS arn_key_usable
FROM rules r
LEFT JOIN usable_keys k USING (kek_label, kek_version)
LEFT JOIN matches m USING (manifest, rule_id)
LEFT JOIN stored_objects c ON c.bucket = m.bucket AND c.object_key = 'encrypted/' || m.object_key
WHERE r.manifest = 'load'
GROUP BY r.rule_id
