SELECT incident_id, block, occurred_at,
       date_diff('second', max(occurred_at) OVER (
           in_order RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
       ), occurred_at) AS gap_seconds,
       count(*) OVER (
           in_order RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING
       ) AS prior_30_days
FROM ${reports.unshifted_incidents}
WHERE occurred_at IS NOT NULL AND block IS NOT NULL
WINDOW in_order AS (PARTITION BY block ORDER BY occurred_at)
