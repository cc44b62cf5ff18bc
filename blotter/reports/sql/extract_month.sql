SELECT incident_id, month FROM ${reports.shifted_incidents}
