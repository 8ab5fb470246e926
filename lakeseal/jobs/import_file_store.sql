WITH folders AS (
    SELECT DISTINCT bucket, array_to_string(segments[:unnest(range(1, len(segments)))], '/') AS name
    FROM (SELECT bucket, string_split(object_key, '/') AS segments FROM store)
)
SELECT bucket, object_key, sealed, octet_length(content) AS content_bytes,
       sha256(content) AS content_sha256, sha256(wrapped_key) AS wrapped_sha256,
       if(sealed, content_md5, NULL) AS content_md5,
       if(sealed, sse_kms_key_id, NULL) AS sse_kms_key_id,
       if(sealed, key_descriptor, NULL) AS key_descriptor
FROM store o
WHERE content IS NOT NULL AND strlen(object_key) <= 1024 AND NOT contains(bucket, '/')
  AND NOT EXISTS (SELECT 1 FROM folders f WHERE f.bucket = o.bucket AND f.name = o.object_key)
  AND len([segment FOR segment IN string_split(bucket || '/' || object_key, '/')
           IF segment IN ('', '.', '..') OR strlen(segment) > 255
              OR regexp_matches(segment, '[\x00-\x1f]')]) = 0
