SELECT year(${reports.shifted_time})::INTEGER AS year, primary_type, count(*) AS incident_count,
       count(*) FILTER (${reports.arrest_flag}) AS arrest_count
FROM ${streaming.stream_change_upsert}
GROUP BY ALL
