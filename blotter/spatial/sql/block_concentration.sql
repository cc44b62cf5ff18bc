WITH blocks AS (
    SELECT year, count(*) AS hits, sum(count(*)) OVER (PARTITION BY year) AS total,
           row_number() OVER busiest_first AS place, sum(count(*)) OVER busiest_first AS so_far
    FROM ${reports.shifted_incidents}
    WHERE year IS NOT NULL AND block IS NOT NULL
    GROUP BY year, block
    WINDOW busiest_first AS (PARTITION BY year ORDER BY count(*) DESC, block)
)
SELECT year, sum(hits)::BIGINT AS incident_count, count(*) AS block_count,
       min(place) FILTER (2 * so_far >= total) AS blocks_for_half,
       ((block_count + 1) * incident_count - 2 * sum(place * hits)) / (block_count * incident_count) AS gini
FROM blocks
GROUP BY year
