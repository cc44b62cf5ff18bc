SELECT year, count(*) AS incident_count
FROM ${reports.shifted_incidents}
GROUP BY year
ORDER BY year NULLS FIRST
