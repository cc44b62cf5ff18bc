SELECT DISTINCT completion_id, deployment_id, split_part(object_name, '/', 1) AS folder, started_at,
       written_at AS marked_at, (epoch_us(started_at) - epoch_us(written_at)) // 1000000 AS age_seconds
FROM ${monitoring.run_durations} AS runs
JOIN bucket_listings ON bucket_listings.message_id = runs.completion_id
WHERE object_name = split_part(object_name, '/', 1) || '/_SUCCESS' AND written_at < started_at
