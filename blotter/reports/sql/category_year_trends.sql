WITH counts AS (
    SELECT year, primary_type, count(*) AS incident_count, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share,
           (rank() OVER (PARTITION BY year ORDER BY count(*) DESC))::INTEGER AS rank
    FROM ${reports.shifted_incidents}
    WHERE year IS NOT NULL
    GROUP BY year, primary_type
)
SELECT counts.*, coalesce(earlier.incident_count, 0) AS previous_count,
       (counts.incident_count - earlier.incident_count) / earlier.incident_count AS growth
FROM counts
LEFT JOIN counts AS earlier
  ON earlier.year = counts.year - 1 AND earlier.primary_type IS NOT DISTINCT FROM counts.primary_type
