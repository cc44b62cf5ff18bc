SELECT location_description, count(*) AS incident_count FROM incidents GROUP BY location_description
