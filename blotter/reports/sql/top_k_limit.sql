SELECT primary_type, count(*) AS incident_count
FROM incidents
GROUP BY primary_type
ORDER BY incident_count DESC, primary_type NULLS LAST
LIMIT 15
