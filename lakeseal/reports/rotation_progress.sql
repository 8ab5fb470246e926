SELECT m.bucket,
       CASE WHEN m.kek_label = m.target_label AND m.kek_version = m.rule_version THEN 'DONE'
            WHEN c.kek_label = m.target_label AND c.kek_version = m.rule_version
                 AND c.last_modified > m.last_modified THEN 'COPIED'
            WHEN c.bucket IS NOT NULL THEN 'OUTDATED' ELSE 'NO_COPY' END AS stage,
       count(*) AS objects, sum(m.size)::BIGINT AS bytes, max(c.last_modified) AS last_copy
FROM matches m
LEFT JOIN store c ON c.bucket = m.bucket AND c.object_key = 're-encrypted/' || m.object_key
WHERE m.manifest = 'rotation' AND m.wins
GROUP BY ALL
