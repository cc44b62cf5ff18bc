WITH starts AS (
    SELECT DISTINCT message_id, deployment_id, published_at AS started_at, published_at + INTERVAL 60 MINUTE AS deadline
    FROM run_messages
    WHERE topic = 'extract_transform'
)
SELECT *
FROM starts
WHERE deadline < (SELECT max(published_at) FROM run_messages)
  AND NOT EXISTS (
      SELECT 1
      FROM run_messages AS answer
      WHERE answer.topic = 'load' AND answer.deployment_id = starts.deployment_id
        AND answer.published_at BETWEEN started_at AND deadline
  )
