WITH reported AS (SELECT *, district_id AS scope, 2020 AS as_of_year FROM incidents)
SELECT scope AS district_id, * EXCLUDE (scope) FROM ${plans.five_reports}
