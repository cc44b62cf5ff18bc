WITH events AS (
    SELECT DISTINCT incident_id, district_id, occurred_at
    FROM ${reports.unshifted_incidents}
    WHERE occurred_at IS NOT NULL
)
SELECT district_id, (occurred_at::DATE - days_back)::TIMESTAMP AS window_start,
       (occurred_at::DATE - days_back + 7)::TIMESTAMP AS window_end, count(*) AS incident_count
FROM (SELECT *, unnest(range(7))::INTEGER AS days_back FROM events)
GROUP BY ALL
