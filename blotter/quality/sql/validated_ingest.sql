SELECT source_year,
       CASE WHEN coalesce(date_text, '') = '' THEN 'missing_date'
            WHEN occurred_at IS NULL THEN 'bad_date'
            WHEN coalesce(primary_type, '') = '' THEN 'missing_category'
            WHEN coalesce(location_description, '') = '' THEN 'missing_location'
            WHEN arrest IS NULL THEN 'bad_arrest'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count
FROM ${reports.unshifted_incidents}
GROUP BY source_year, outcome
