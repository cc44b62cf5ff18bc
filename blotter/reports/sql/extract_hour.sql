SELECT incident_id, hour FROM ${reports.shifted_incidents}
