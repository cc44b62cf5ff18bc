WITH ranked AS (
    SELECT year, location_description, count(*) AS incident_count,
           (rank() OVER (PARTITION BY year ORDER BY count(*) DESC))::INTEGER AS rank
    FROM ${reports.shifted_incidents}
    WHERE year IS NOT NULL AND primary_type = 'THEFT'
    GROUP BY year, location_description
)
SELECT ranked.*, earlier.rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
  ON earlier.year = ranked.year - 1 AND earlier.location_description IS NOT DISTINCT FROM ranked.location_description
WHERE ranked.rank <= 10
