SELECT block, primary_type, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM incidents
WHERE block IS NOT NULL AND primary_type IS NOT NULL
GROUP BY block, primary_type
QUALIFY count_estimate * 1000 >= total_rows
