SELECT *, regexp_extract(kek_label, '([^_]+)_*$', 1) AS family
FROM (
    SELECT bucket, object_key,
           CASE WHEN is_upper THEN 'UPPER' WHEN NOT is_upper THEN 'LOWER'
                WHEN is_loader_object THEN 'LOADER' WHEN key_descriptor IS NULL THEN 'NO_ENTRY'
                ELSE 'BROKEN' END AS form,
           if(is_loader_object, user_metadata['dpKekLabel'], kek_label) AS kek_label,
           if(is_loader_object, user_metadata['dpKekVersion'], kek_version) AS kek_version
    FROM store
)
