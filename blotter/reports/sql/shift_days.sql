SELECT incident_id, ${reports.strict_time} AS occurred_at, ${reports.shifted_time} AS reported_at FROM incidents
