SELECT incident_id, occurred_at, primary_type, location_description, arrest
FROM ${reports.shifted_incidents}
WHERE primary_type = 'THEFT'
