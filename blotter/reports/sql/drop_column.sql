SELECT location_description FROM ${reports.having_count}
