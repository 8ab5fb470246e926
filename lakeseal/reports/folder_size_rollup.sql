WITH levels AS (
    SELECT *, unnest(range(len(segments)))::INT AS depth
    FROM (SELECT bucket, size, sealed, string_split(object_key, '/') AS segments FROM store)
)
SELECT bucket, if(depth = 0, '', array_to_string(segments[:depth], '/') || '/') AS prefix, depth,
       count(*) AS objects, count(*) FILTER (sealed) AS sealed_objects,
       sum(size)::BIGINT AS bytes, max(size) AS largest
FROM levels
GROUP BY ALL
