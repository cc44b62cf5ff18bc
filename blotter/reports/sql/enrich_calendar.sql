SELECT incident_id, date_text, primary_type, location_description, arrest, occurred_at, year, month, hour
FROM ${reports.shifted_incidents}
