-- The five reports of the table "reported", which holds raw incident rows with a scope and an as_of_year.
WITH timed AS (
    SELECT *, ${reports.shifted_time} AS occurred_at, ${reports.arrest_flag} AS is_arrest FROM reported
)
SELECT scope, 'monthly_incident_counts' AS table_name, month(occurred_at)::VARCHAR AS label,
       count(*) AS incident_count, NULL::INTEGER AS rank
FROM timed
WHERE year(occurred_at) BETWEEN as_of_year - 5 AND as_of_year
GROUP BY scope, label
UNION ALL
SELECT scope, 'top_locations_for_category', location_description, count(*),
       (rank() OVER (PARTITION BY scope ORDER BY count(*) DESC))::INTEGER AS rank
FROM timed
WHERE year(occurred_at) BETWEEN as_of_year - 3 AND as_of_year AND primary_type = 'THEFT'
GROUP BY scope, location_description
QUALIFY rank <= 10
UNION ALL
SELECT scope, 'yearly_incident_counts', year(occurred_at)::VARCHAR AS label, count(*), NULL
FROM timed
GROUP BY scope, label
UNION ALL
SELECT scope, 'quiet_night_locations', location_description, NULL, NULL
FROM timed
WHERE hour(occurred_at) NOT BETWEEN 5 AND 21
GROUP BY scope, location_description
HAVING count(*) = 1
UNION ALL
SELECT scope, 'top_arrest_categories', primary_type, count(*), NULL
FROM timed
WHERE is_arrest AND year(occurred_at) BETWEEN 2016 AND 2019
GROUP BY scope, primary_type
QUALIFY row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, primary_type NULLS LAST) <= 15
