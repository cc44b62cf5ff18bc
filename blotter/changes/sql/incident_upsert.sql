WITH applied AS (
    SELECT *
    FROM ${changes.winning_changes} AS winner
    WHERE NOT EXISTS (
        SELECT 1
        FROM incidents
        WHERE incidents.incident_id = winner.incident_id
          AND incidents.updated_at > coalesce(winner.updated_at, '-infinity')
    )
)
SELECT incident_id, date_text, primary_type, location_description, arrest_text, updated_at, change_id
FROM applied
WHERE NOT deleted
UNION ALL
SELECT incident_id, date_text, primary_type, location_description, arrest_text, updated_at, NULL
FROM incidents
WHERE incident_id NOT IN (SELECT incident_id FROM applied)
