WITH deciding AS (
    SELECT *, bool_or(is_stored) OVER (PARTITION BY bucket, object_key) AS was_stored,
           try_cast(user_metadata['x-amz-matdesc'] AS JSON) AS members,
           if(json_exists(members, '$.dpKeKLabel'), 'dpKeK', 'dpKek') AS spelling,
           members ->> (spelling || 'Label') AS named_label,
           members ->> (spelling || 'Version') AS named_version
    FROM (SELECT *, false AS is_delete_marker, true AS is_stored FROM stored_objects
          UNION ALL BY NAME SELECT *, false AS is_stored FROM object_changes)
    QUALIFY row_number() OVER (
        PARTITION BY bucket, object_key ORDER BY last_modified DESC, version_id DESC, is_stored DESC
    ) = 1
)
SELECT bucket, object_key,
       CASE WHEN is_stored THEN 'KEPT' WHEN was_stored THEN 'REPLACED' ELSE 'INSERTED' END AS origin,
       version_id, last_modified, size,
       if(named_version IS NULL, NULL, named_label) AS kek_label,
       if(named_label IS NULL, NULL, named_version) AS kek_version,
       sha256(content) AS content_sha256
FROM deciding
WHERE NOT is_delete_marker
