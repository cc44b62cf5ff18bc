WITH ordered AS (
    SELECT *, lead(topic) OVER in_order AS next_topic, lead(message_id) OVER in_order AS next_id,
           lead(published_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT * FROM run_messages WHERE topic IN ('extract_transform', 'load'))
    WINDOW in_order AS (PARTITION BY deployment_id ORDER BY published_at, message_id)
)
SELECT message_id, deployment_id, published_at AS started_at,
       CASE next_topic WHEN 'load' THEN 'completed' WHEN 'extract_transform' THEN 'superseded' ELSE 'open' END
           AS outcome,
       CASE next_topic WHEN 'load' THEN next_id END AS completion_id,
       CASE next_topic WHEN 'load' THEN (epoch_us(next_at) - epoch_us(published_at)) // 1000000 END AS duration_seconds
FROM ordered
WHERE topic = 'extract_transform'
