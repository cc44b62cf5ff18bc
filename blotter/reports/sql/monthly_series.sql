WITH counts AS (
    SELECT primary_type, make_date(year, month, 1) AS month_start, count(*) AS incidents
    FROM ${reports.shifted_incidents}
    WHERE year IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT primary_type,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM counts
    GROUP BY primary_type
), filled AS (
    SELECT months.*, coalesce(incidents, 0) AS incident_count
    FROM months
    LEFT JOIN counts
      ON counts.primary_type IS NOT DISTINCT FROM months.primary_type AND counts.month_start = months.month_start
)
SELECT *,
       (sum(incident_count) OVER (in_order ROWS 11 PRECEDING))::BIGINT AS trailing_12_months,
       (sum(incident_count) OVER in_year)::BIGINT AS year_to_date,
       lag(incident_count, 12, 0) OVER in_order AS year_earlier
FROM filled
WINDOW in_order AS (PARTITION BY primary_type ORDER BY month_start),
       in_year AS (PARTITION BY primary_type, year(month_start) ORDER BY month_start)
