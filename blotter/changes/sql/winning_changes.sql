SELECT *
FROM incident_changes
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
