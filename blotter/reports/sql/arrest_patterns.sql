WITH known AS (
    SELECT *, hour >= 22 OR hour <= 4 AS night FROM ${reports.unshifted_incidents} WHERE arrest IS NOT NULL
)
SELECT primary_type, location_description, district_id, night,
       count(*) AS row_count, count(*) FILTER (arrest) AS arrest_count,
       avg(arrest::INTEGER) / (SELECT nullif(avg(arrest::INTEGER), 0) FROM known) AS lift
FROM known
GROUP BY CUBE (primary_type, location_description, district_id, night)
HAVING count(*) * 200 >= (SELECT count(*) FROM known)
   AND grouping(primary_type, location_description, district_id, night) < 15
   AND (grouping(primary_type) = 1 OR primary_type IS NOT NULL)
   AND (grouping(location_description) = 1 OR location_description IS NOT NULL)
   AND (grouping(district_id) = 1 OR district_id IS NOT NULL)
   AND (grouping(night) = 1 OR night IS NOT NULL)
