SELECT * FROM ${reports.count_by} WHERE incident_count = 1
