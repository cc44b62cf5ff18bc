SELECT incident_id, source_year, year FROM ${reports.shifted_incidents}
