SELECT location_description, min(hour) >= 22 OR min(hour) <= 4 AS really_at_night
FROM ${reports.shifted_incidents}
WHERE occurred_at IS NOT NULL
GROUP BY location_description
HAVING count(*) = 1
