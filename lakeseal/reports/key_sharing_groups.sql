WITH RECURSIVE uses AS (
    SELECT bucket, key_bytes, count(*) AS objects
    FROM store LEFT JOIN usable_keys USING (kek_label, kek_version) GROUP BY ALL
), reach(bucket, reached) AS (
    SELECT bucket, bucket FROM uses
    UNION
    SELECT reach.bucket, there.bucket
    FROM reach JOIN uses here ON here.bucket = reach.reached JOIN uses there USING (key_bytes)
)
SELECT reach.bucket, count(key_bytes) FILTER (reached = reach.bucket) AS secrets,
       min(reached) AS group_id, count(DISTINCT reached) AS group_buckets,
       count(DISTINCT key_bytes) AS group_secrets, sum(objects)::BIGINT AS group_objects
FROM reach JOIN uses ON uses.bucket = reach.reached
GROUP BY reach.bucket
