SELECT incidents.offense_code, incidents.primary_type, listed.primary_type AS listed_type,
       CASE WHEN coalesce(incidents.offense_code, '') = '' THEN 'no_code'
            WHEN listed.offense_code IS NULL THEN 'unlisted'
            WHEN incidents.primary_type = listed.primary_type THEN 'match'
            ELSE 'mismatch' END AS outcome,
       count(*) AS row_count
FROM incidents
LEFT JOIN offense_codes AS listed ON listed.offense_code = incidents.offense_code
GROUP BY ALL
