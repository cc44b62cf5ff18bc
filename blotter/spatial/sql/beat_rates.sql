WITH counts AS (
    SELECT beats.beat_id, year, count(*) AS incidents, sum(severity) AS severities
    FROM ${reports.shifted_incidents} AS shifted
    LEFT JOIN beats ON beats.beat_id = shifted.beat_id
    LEFT JOIN offense_codes ON offense_codes.offense_code = shifted.offense_code
    WHERE year IS NOT NULL
    GROUP BY ALL
), beat_years AS (
    SELECT beat_id, district_id, residents, unnest((SELECT list(DISTINCT year) FROM counts)) AS year FROM beats
)
SELECT beat_id, year, district_id, coalesce(incidents, 0) AS incident_count,
       coalesce(severities, 0)::BIGINT AS severity_sum,
       CASE WHEN residents > 0 THEN 1000 * incident_count / residents END AS per_1000_residents
FROM beat_years
FULL JOIN counts USING (beat_id, year)
