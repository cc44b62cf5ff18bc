SELECT incident_id, date_text, occurred_at FROM ${reports.unshifted_incidents}
