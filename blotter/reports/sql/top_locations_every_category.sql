SELECT primary_type, location_description, count(*) AS incident_count,
       (rank() OVER (PARTITION BY primary_type ORDER BY count(*) DESC))::INTEGER AS rank,
       count(*) / sum(count(*)) OVER (PARTITION BY primary_type) AS share
FROM ${reports.shifted_incidents}
WHERE year BETWEEN 2017 AND 2020
GROUP BY primary_type, location_description
QUALIFY rank <= 10
