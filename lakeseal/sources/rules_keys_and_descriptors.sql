-- The parsed manifests, keys and descriptors that every cross-check statement builds on.
WITH manifest_lines AS (
    SELECT manifest, line_no AS rule_id,
           CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line END AS members
    FROM (SELECT 'rotation' AS manifest, * FROM rotation_manifest
          UNION ALL SELECT 'load', * FROM load_manifest)
    WHERE regexp_matches(line, '[^ \t\r\n]')
), manifest_fields AS (
    SELECT manifest, rule_id, members,
           if(manifest = 'load', members ->> 'loadBucket', members ->> 'bucket') AS bucket,
           members ->> 'prefix' AS prefix,
           members ->> 'exclude' AS exclude_prefix,
           if(manifest = 'load', members ->> 'keyArn', '') AS key_arn,
           members ->> 'dpKekLabel' AS kek_label,
           members ->> 'dpKekVersion' AS kek_version
    FROM manifest_lines
), rules AS (
    SELECT *, coalesce(starts_with(prefix, exclude_prefix), false) AS excludes_all,
           replace(regexp_extract(key_arn, '([^/]+)/*$', 1), '-', '') AS arn_text,
           CASE WHEN strlen(arn_text) IN (16, 24, 32) THEN arn_text END AS arn_key
    FROM manifest_fields
    WHERE (bucket || prefix || key_arn || kek_label || kek_version) IS NOT NULL
), secret_labels AS (
    SELECT revision, published_at,
           unnest(map_entries(json_transform(try_cast(body AS JSON), '"MAP(VARCHAR, JSON)"'))) AS label
    FROM secrets_documents
), secret_versions AS (
    SELECT revision, published_at, label.key AS kek_label,
           unnest(map_entries(json_transform(label.value, '"MAP(VARCHAR, VARCHAR)"'))) AS entry
    FROM secret_labels
), listed_keys AS (
    SELECT revision, published_at, kek_label, entry.key AS kek_version,
           rtrim(regexp_replace(entry.value, '[ \t\r\n]', '', 'g'), '=') AS bare,
           CASE WHEN bare IS NULL THEN 'NO_SECRET'
                WHEN regexp_matches(bare, '[^A-Za-z0-9+/_-]') THEN 'BAD_BASE64'
                WHEN length(bare) NOT IN (22, 32, 43) THEN 'BAD_LENGTH'
                ELSE 'OK' END AS status,
           CASE WHEN status = 'OK'
                THEN from_base64(translate(bare, '-_', '+/') || repeat('=', (44 - length(bare)) % 4))
           END AS key_bytes
    FROM secret_versions
), ring AS (
    SELECT * FROM listed_keys WHERE revision = (SELECT max(revision) FROM secrets_documents)
), usable_keys AS (
    SELECT kek_label, kek_version, key_bytes FROM ring WHERE status = 'OK'
), descriptor_pairs AS (
    SELECT key_descriptor, try_cast(key_descriptor AS JSON) AS members,
           json_exists(members, '$.dpKeKLabel') AS is_upper,
           if(is_upper, members ->> 'dpKeKLabel', members ->> 'dpKekLabel') AS kek_label,
           if(is_upper, members ->> 'dpKeKVersion', members ->> 'dpKekVersion') AS kek_version
    FROM (SELECT user_metadata['x-amz-matdesc'] AS key_descriptor FROM stored_objects
          UNION SELECT key_descriptor FROM object_versions)
), descriptors AS (
    SELECT key_descriptor, is_upper, kek_label, kek_version FROM descriptor_pairs
    WHERE kek_label IS NOT NULL AND kek_version IS NOT NULL
), store AS (
    SELECT *, wrapped_key IS NOT NULL AS sealed,
           sealed AND kek_label IS NULL
               AND (user_metadata['dpKekLabel'] || user_metadata['dpKekVersion']) IS NOT NULL
               AS is_loader_object,
           NOT sealed AND NOT starts_with(object_key, 'encrypted/') AS awaits_load
    FROM (SELECT *, user_metadata['x-amz-matdesc'] AS key_descriptor FROM stored_objects)
    LEFT JOIN descriptors USING (key_descriptor)
), matches AS (
    SELECT o.*, r.manifest, r.rule_id, r.kek_label AS rule_label, r.kek_version AS rule_version,
           r.kek_label || '_' || regexp_extract(o.kek_label, '([^_]+)_*$', 1) AS target_label,
           r.rule_id = max(r.rule_id) OVER (PARTITION BY r.manifest, o.version_id) AS wins
    FROM store o
    JOIN rules r ON o.bucket = r.bucket AND starts_with(o.object_key, r.prefix)
    WHERE NOT coalesce(starts_with(o.object_key, r.exclude_prefix), false)
      AND NOT (r.manifest = 'rotation' AND starts_with(o.object_key, 're-encrypted/'))
), feed AS (
    SELECT *, row_number() OVER (
                  PARTITION BY bucket, object_key ORDER BY last_modified DESC, version_id DESC
              ) = 1 AS is_latest
    FROM (SELECT DISTINCT * FROM object_versions)
    LEFT JOIN descriptors USING (key_descriptor)
)
