SELECT *, objects / sum(objects) OVER (PARTITION BY bucket) AS object_share
FROM (
    SELECT bucket,
           CASE WHEN NOT sealed THEN 'PLAIN' WHEN is_loader_object THEN 'DERIVABLE_KEY'
                WHEN key_bytes IS NOT NULL THEN 'RING_KEY'
                WHEN kek_label IS NOT NULL THEN 'MISSING_KEY' ELSE 'UNKNOWN_KEY' END AS client_side,
           coalesce(sse_kms_key_id != '', false) AS server_side,
           count(*) AS objects, sum(size)::BIGINT AS bytes
    FROM store LEFT JOIN usable_keys USING (kek_label, kek_version)
    GROUP BY ALL
)
