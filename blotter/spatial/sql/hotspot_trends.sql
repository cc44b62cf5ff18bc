WITH cell_years AS (
    SELECT cell_x, cell_y, year, count(*) AS hits,
           count(*) * count(*) OVER (PARTITION BY year) >= 2 * sum(count(*)) OVER (PARTITION BY year) AS dense
    FROM ${spatial.placed_incidents}
    WHERE year BETWEEN 2014 AND 2018
    GROUP BY cell_x, cell_y, year
), cells AS (
    SELECT cell_x, cell_y, sum(hits)::BIGINT AS incident_count,
           coalesce(sum(hits) FILTER (year = 2018), 0)::BIGINT AS last_year_count,
           list(year ORDER BY year) FILTER (dense) AS years
    FROM cell_years
    GROUP BY cell_x, cell_y
    HAVING bool_or(dense)
)
SELECT * EXCLUDE (years), len(years) AS dense_years, years[1] AS first_dense_year, years[-1] AS last_dense_year,
       CASE WHEN years = [2014, 2015, 2016, 2017, 2018] THEN 'persistent'
            WHEN years IN ([2015, 2016, 2017, 2018], [2016, 2017, 2018], [2017, 2018]) THEN 'emerging'
            WHEN years = [2018] THEN 'new'
            WHEN list_contains(years, 2018) THEN 'recurring'
            ELSE 'former' END AS pattern
FROM cells
