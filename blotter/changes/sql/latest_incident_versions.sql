SELECT incident_id, date_text, primary_type, location_description, arrest_text, updated_at,
       count(*) OVER (PARTITION BY incident_id) AS row_count
FROM incidents
QUALIFY row_number() OVER (
    PARTITION BY incident_id
    ORDER BY updated_at DESC NULLS LAST, date_text NULLS LAST, primary_type NULLS LAST,
             location_description NULLS LAST, arrest_text NULLS LAST
) = 1
