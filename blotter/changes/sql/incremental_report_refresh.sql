WITH reported AS (SELECT *, 0 AS scope, 2020 AS as_of_year FROM ${changes.incident_upsert})
SELECT * EXCLUDE (scope) FROM ${plans.five_reports}
