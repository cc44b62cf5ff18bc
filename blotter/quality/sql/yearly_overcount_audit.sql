SELECT year, count(*) AS row_count, count(DISTINCT shifted) AS distinct_rows,
       count(DISTINCT incident_id) AS distinct_ids, count(DISTINCT nullif(case_number, '')) AS distinct_cases
FROM ${reports.shifted_incidents} AS shifted
GROUP BY year
