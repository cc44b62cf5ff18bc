SELECT *, (rank() OVER (ORDER BY incident_count DESC))::INTEGER AS rank FROM ${reports.count_by}
