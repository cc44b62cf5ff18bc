WITH objects AS (
    SELECT DISTINCT message_id, object_name, size_bytes, split_part(object_name, '/', 1) AS folder,
           regexp_full_match(object_name, '[^/]*/[^/_.][^/]*\.parquet') AS is_data
    FROM bucket_listings
    WHERE contains(object_name, '/')
)
SELECT message_id, folder,
       CASE WHEN NOT bool_or(object_name = folder || '/_SUCCESS') THEN 'uncommitted'
            WHEN bool_or(is_data) THEN 'committed'
            ELSE 'empty' END AS state,
       count(*) FILTER (is_data) AS file_count,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
       coalesce(sum(size_bytes) FILTER (starts_with(object_name, folder || '/_temporary/')), 0)::BIGINT
           AS leftover_bytes
FROM objects
GROUP BY message_id, folder
