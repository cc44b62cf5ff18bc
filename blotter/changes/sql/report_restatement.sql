WITH both_states AS (
    SELECT year(${reports.shifted_time})::INTEGER AS year, primary_type, ${reports.arrest_flag} AS arrest, is_after
    FROM (
        SELECT date_text, primary_type, arrest_text, false AS is_after FROM incidents
        UNION ALL
        SELECT date_text, primary_type, arrest_text, true FROM ${changes.incident_upsert}
    )
)
SELECT year, primary_type,
       count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after,
       count(*) FILTER (arrest AND NOT is_after) AS arrests_before,
       count(*) FILTER (arrest AND is_after) AS arrests_after
FROM both_states
GROUP BY year, primary_type
HAVING count_before <> count_after OR arrests_before <> arrests_after
