WITH burglaries AS (
    SELECT DISTINCT incident_id, occurred_at::DATE AS day, x, y
    FROM ${spatial.placed_incidents}
    WHERE primary_type = 'BURGLARY' AND occurred_at IS NOT NULL
)
SELECT later.*,
       count(*) FILTER (earlier.x = later.x AND earlier.y = later.y) AS same_point_count,
       count(*) FILTER (
           pow(earlier.x::DOUBLE - later.x, 2) + pow(earlier.y::DOUBLE - later.y, 2) BETWEEN 1 AND 800 * 800
       ) AS nearby_count
FROM burglaries AS later
LEFT JOIN burglaries AS earlier ON earlier.day BETWEEN later.day - 7 AND later.day - 1
GROUP BY ALL
