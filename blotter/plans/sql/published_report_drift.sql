WITH recounted AS (
    WITH reported AS (
        SELECT *, 0 AS scope, 2020 AS as_of_year
        FROM ${changes.incident_upsert}
        QUALIFY row_number() OVER (
            PARTITION BY incident_id
            ORDER BY updated_at DESC NULLS LAST, date_text NULLS LAST, primary_type NULLS LAST,
                     location_description NULLS LAST, arrest_text NULLS LAST
        ) = 1
    )
    SELECT * FROM ${plans.five_reports}
)
SELECT coalesce(published.table_name, recounted.table_name) AS table_name,
       coalesce(published.label, recounted.label) AS label,
       CASE WHEN published.table_name IS NULL THEN 'missing'
            WHEN recounted.table_name IS NULL THEN 'surplus'
            ELSE 'changed' END AS difference,
       published.incident_count AS published_count, recounted.incident_count AS recounted_count,
       published.rank AS published_rank, recounted.rank AS recounted_rank
FROM ${plans.report_batch} AS published
FULL JOIN recounted
       ON recounted.table_name = published.table_name AND recounted.label IS NOT DISTINCT FROM published.label
WHERE difference <> 'changed' OR published_count <> recounted_count OR published_rank <> recounted_rank
