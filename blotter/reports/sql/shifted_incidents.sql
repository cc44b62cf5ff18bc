SELECT *, year(occurred_at)::INTEGER AS year, month(occurred_at)::INTEGER AS month, hour(occurred_at)::INTEGER AS hour
FROM (SELECT *, ${reports.shifted_time} AS occurred_at, ${reports.arrest_flag} AS arrest FROM incidents)
