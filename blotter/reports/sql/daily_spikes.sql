WITH days AS (
    SELECT district_id, occurred_at::DATE AS day, count(*) AS incident_count
    FROM ${reports.unshifted_incidents}
    WHERE occurred_at IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT *, min(day) OVER (PARTITION BY district_id) AS first_day,
           coalesce(sum(incident_count) OVER recent, 0) AS total,
           28 * coalesce(sum(incident_count * incident_count) OVER recent, 0) - total * total AS spread
    FROM days
    WINDOW recent AS (
        PARTITION BY district_id ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT district_id, day, incident_count, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_sd
FROM baselines
WHERE day - first_day >= 28 AND incident_count >= 3 AND 28 * incident_count > total
  AND (28 * incident_count - total) * (28 * incident_count - total) > 9 * spread
