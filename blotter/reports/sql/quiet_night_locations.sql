SELECT location_description
FROM ${reports.shifted_incidents}
WHERE hour >= 22 OR hour <= 4
GROUP BY location_description
HAVING count(*) = 1
