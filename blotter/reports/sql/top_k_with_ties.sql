SELECT * FROM ${reports.rank_by_count} WHERE rank <= 10
