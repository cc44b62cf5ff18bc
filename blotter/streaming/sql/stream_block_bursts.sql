WITH times AS (
    SELECT block, occurred_at, count(*) AS hits,
           occurred_at > lag(occurred_at) OVER (PARTITION BY block ORDER BY occurred_at) + INTERVAL 24 HOUR AS opens
    FROM ${reports.unshifted_incidents}
    WHERE occurred_at IS NOT NULL AND block IS NOT NULL
    GROUP BY block, occurred_at
)
SELECT block, min(occurred_at) AS first_at, max(occurred_at) AS last_at, sum(hits)::BIGINT AS incident_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY block ORDER BY occurred_at) AS burst FROM times)
GROUP BY block, burst
HAVING incident_count >= 3
