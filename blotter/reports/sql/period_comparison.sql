WITH periods (period, is_current, first_day, last_day) AS (
    VALUES ('week', true, DATE '2018-12-25', DATE '2018-12-31'),
           ('week', false, DATE '2017-12-26', DATE '2018-01-01'),
           ('four_weeks', true, DATE '2018-12-04', DATE '2018-12-31'),
           ('four_weeks', false, DATE '2017-12-05', DATE '2018-01-01'),
           ('year_to_date', true, DATE '2018-01-01', DATE '2018-12-31'),
           ('year_to_date', false, DATE '2017-01-01', DATE '2017-12-31')
), counts AS (
    SELECT district_id, primary_type, period,
           count(*) FILTER (is_current) AS incident_count, count(*) FILTER (NOT is_current) AS year_earlier
    FROM ${reports.unshifted_incidents}
    JOIN periods ON occurred_at::DATE BETWEEN first_day AND last_day
    GROUP BY district_id, primary_type, period
)
SELECT *, (incident_count - year_earlier) / nullif(year_earlier, 0) AS change,
       (incident_count - year_earlier) / sqrt(incident_count + year_earlier) AS z_score
FROM counts
