WITH moved AS (
    SELECT year, source_year, occurred_at::DATE + 1095 AS by_days, (occurred_at + INTERVAL 3 YEAR)::DATE AS by_years
    FROM ${reports.unshifted_incidents}
    WHERE occurred_at IS NOT NULL
)
SELECT year, count(*) AS row_count,
       count(*) FILTER (by_days <> by_years) AS other_day_count,
       count(*) FILTER (last_day(by_days) <> last_day(by_years)) AS other_month_count,
       count(*) FILTER (year(by_days) <> year(by_years)) AS other_year_count,
       count(*) FILTER (source_year <> year) AS wrong_source_year_count
FROM moved
GROUP BY year
