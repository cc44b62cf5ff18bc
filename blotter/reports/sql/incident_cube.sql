SELECT grouping(year) = 1 AS all_years, grouping(primary_type) = 1 AS all_categories,
       grouping(location_description) = 1 AS all_locations, year, primary_type, location_description,
       count(*) AS incident_count, count(*) FILTER (arrest) AS arrest_count
FROM ${reports.shifted_incidents}
GROUP BY CUBE (year, primary_type, location_description)
HAVING count(*) > 0
