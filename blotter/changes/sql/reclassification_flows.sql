WITH periods AS (
    SELECT *, coalesce(lower(arrest_text) = 'true', false) AS arrest FROM ${changes.incident_history}
), steps AS (
    SELECT *, lead(valid_from) OVER in_order IS DISTINCT FROM valid_to AS withdrawn,
           lead(primary_type) OVER in_order AS next_type, lead(arrest) OVER in_order AS next_arrest
    FROM periods
    WINDOW in_order AS (PARTITION BY incident_id ORDER BY valid_from)
)
SELECT primary_type AS from_type, CASE WHEN NOT withdrawn THEN next_type END AS to_type, withdrawn,
       count(*) AS change_count,
       count(*) FILTER (NOT arrest AND NOT withdrawn AND next_arrest) AS arrests_added,
       count(*) FILTER (arrest AND (withdrawn OR NOT next_arrest)) AS arrests_removed,
       avg((epoch_us(valid_to) - epoch_us(valid_from)) // 1000000) / 86400 AS mean_days
FROM steps
WHERE valid_to IS NOT NULL
GROUP BY from_type, to_type, withdrawn
