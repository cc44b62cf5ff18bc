SELECT * FROM ${reports.count_by} ORDER BY incident_count, location_description NULLS FIRST
