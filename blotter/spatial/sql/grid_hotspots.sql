WITH cells AS (
    SELECT cell_x, cell_y, count(*) AS hits FROM ${spatial.placed_incidents} GROUP BY cell_x, cell_y
), in_area AS (
    SELECT *, min(cell_x) OVER () AS x0, max(cell_x) OVER () AS x1,
           min(cell_y) OVER () AS y0, max(cell_y) OVER () AS y1,
           sum(hits) OVER () AS total, sum(hits * hits) OVER () AS squares,
           (SELECT sum(other.hits)::BIGINT
            FROM cells AS other
            WHERE other.cell_x BETWEEN cells.cell_x - 1 AND cells.cell_x + 1
              AND other.cell_y BETWEEN cells.cell_y - 1 AND cells.cell_y + 1) AS neighbourhood_count
    FROM cells
), sized AS (
    SELECT *, (x1 - x0 + 1)::BIGINT * (y1 - y0 + 1) AS n,
           (1 + (cell_x > x0)::INTEGER + (cell_x < x1)::INTEGER)
               * (1 + (cell_y > y0)::INTEGER + (cell_y < y1)::INTEGER) AS w
    FROM in_area
)
SELECT cell_x, cell_y, hits AS incident_count, neighbourhood_count,
       CASE WHEN w < n AND n * squares > total * total
            THEN (neighbourhood_count - total / n * w)
                 / (sqrt(n * squares - total * total) / n * sqrt(w * (n - w) / (n - 1))) END AS z_score
FROM sized
