WITH reported AS (SELECT *, 0 AS scope, 2020 AS as_of_year FROM incidents)
SELECT * EXCLUDE (scope) FROM ${plans.five_reports}
