SELECT location_description, count(*) AS incident_count, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS rank
FROM ${reports.shifted_incidents}
WHERE year BETWEEN 2017 AND 2020 AND primary_type = 'THEFT'
GROUP BY location_description
QUALIFY rank <= 10
