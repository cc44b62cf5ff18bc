SELECT incident_id, occurred_at, primary_type, location_description, arrest
FROM ${reports.shifted_incidents}
WHERE year BETWEEN 2015 AND 2020
