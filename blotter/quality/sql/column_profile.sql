WITH names AS (
    SELECT ['case_number', 'date_text', 'block', 'offense_code', 'primary_type', 'description',
            'location_description', 'arrest_text'][place] AS column_name, place
    FROM range(1, 9) AS places(place)
), counts AS (
    SELECT place, value, count(*) AS n
    FROM (
        SELECT unnest(range(1, 9)) AS place,
               unnest([case_number, date_text, block, offense_code, primary_type, description,
                       location_description, arrest_text]) AS value
        FROM incidents
    )
    GROUP BY place, value
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       count(value) AS distinct_count,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM names
LEFT JOIN counts USING (place)
GROUP BY column_name
