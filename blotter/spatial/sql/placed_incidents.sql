SELECT *, floor(x / 500)::INTEGER AS cell_x, floor(y / 500)::INTEGER AS cell_y
FROM ${reports.unshifted_incidents}
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT (x = 0 AND y = 0)
