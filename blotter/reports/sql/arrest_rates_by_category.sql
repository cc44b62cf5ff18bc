WITH rates AS (
    SELECT primary_type, count(*) AS incident_count, count(arrest) AS known_count,
           count(*) FILTER (arrest) AS arrest_count, arrest_count / nullif(known_count, 0) AS arrest_rate
    FROM ${reports.shifted_incidents}
    WHERE year BETWEEN 2016 AND 2019
    GROUP BY primary_type
)
SELECT *, CASE WHEN known_count > 0 THEN rank() OVER (ORDER BY arrest_rate DESC NULLS LAST) END::INTEGER AS rank
FROM rates
