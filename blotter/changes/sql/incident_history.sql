WITH versions AS (
    SELECT *
    FROM (
        SELECT incident_id, updated_at, change_id, deleted, primary_type, arrest_text FROM incident_changes
        UNION ALL
        SELECT incident_id, updated_at, NULL, false, primary_type, arrest_text FROM incidents
    )
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY incident_id, updated_at
        ORDER BY change_id DESC NULLS LAST, primary_type NULLS LAST, arrest_text NULLS LAST
    ) = 1
), starts AS (
    SELECT *, CASE WHEN deleted THEN [] ELSE [primary_type, arrest_text] END AS state
    FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY incident_id ORDER BY updated_at)
)
SELECT incident_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY incident_id ORDER BY updated_at) AS valid_to, primary_type, arrest_text
FROM starts
QUALIFY NOT deleted
