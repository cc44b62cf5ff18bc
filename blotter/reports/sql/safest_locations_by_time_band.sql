WITH bands AS (
    SELECT location_description, count(*) AS total, unnest(['day', 'evening', 'night']) AS band,
           unnest([count(*) FILTER (hour BETWEEN 5 AND 15),
                   count(*) FILTER (hour BETWEEN 16 AND 21),
                   count(*) FILTER (hour NOT BETWEEN 5 AND 21)]) AS incident_count
    FROM ${reports.unshifted_incidents}
    WHERE occurred_at IS NOT NULL
    GROUP BY location_description
)
SELECT location_description, band, incident_count, incident_count / total AS share,
       (rank() OVER (PARTITION BY band ORDER BY incident_count))::INTEGER AS rank
FROM bands
