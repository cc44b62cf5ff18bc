SELECT year, count(*) AS incident_count, (year(make_timestamp(epoch_us(now()))) - year)::INTEGER AS years_ago
FROM ${reports.shifted_incidents}
GROUP BY year
