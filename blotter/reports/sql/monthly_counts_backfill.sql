WITH shifted AS ${reports.shifted_incidents}
SELECT as_of_year, month, count(*) AS incident_count
FROM (SELECT DISTINCT year AS as_of_year FROM shifted)
JOIN shifted ON year BETWEEN as_of_year - 5 AND as_of_year
GROUP BY as_of_year, month
