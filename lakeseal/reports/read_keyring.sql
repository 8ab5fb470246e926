SELECT kek_label, kek_version, status, octet_length(key_bytes)::INT AS key_length,
       sha256(key_bytes) AS key_sha256,
       CASE WHEN status = 'OK' THEN count(*) OVER (PARTITION BY key_bytes) > 1 END AS shared
FROM ring
