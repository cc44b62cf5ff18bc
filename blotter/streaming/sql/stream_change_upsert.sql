SELECT incident_id, date_text, primary_type, location_description, arrest_text, updated_at, change_id
FROM ${changes.winning_changes}
WHERE NOT deleted
