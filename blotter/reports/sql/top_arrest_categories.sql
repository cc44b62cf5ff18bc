SELECT primary_type, count(*) AS incident_count
FROM ${reports.shifted_incidents}
WHERE arrest AND year BETWEEN 2016 AND 2019
GROUP BY primary_type
ORDER BY incident_count DESC, primary_type NULLS LAST
LIMIT 15
