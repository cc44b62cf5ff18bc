SELECT month, count(*) AS incident_count
FROM ${reports.shifted_incidents}
WHERE year BETWEEN 2015 AND 2020
GROUP BY month
ORDER BY month
