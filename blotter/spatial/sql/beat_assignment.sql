WITH edges AS (
    SELECT beat_id, a.x::HUGEINT AS ax, a.y::HUGEINT AS ay, b.x::HUGEINT AS bx, b.y::HUGEINT AS by_
    FROM (
        SELECT beat_id, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
        FROM beats
        WHERE len(boundary) >= 3 AND len([1 FOR corner IN boundary IF corner.x IS NULL OR corner.y IS NULL]) = 0
    )
), holding AS (
    SELECT x, y, beat_id
    FROM (
        SELECT *, (bx - ax) * (y - ay) - (x - ax) * (by_ - ay) AS side
        FROM (SELECT DISTINCT x, y FROM ${spatial.placed_incidents})
        JOIN edges ON y BETWEEN least(ay, by_) AND greatest(ay, by_)
    )
    GROUP BY x, y, beat_id
    HAVING bool_or(side = 0 AND x BETWEEN least(ax, bx) AND greatest(ax, bx))
        OR count(*) FILTER ((ay > y) <> (by_ > y) AND (side > 0) = (by_ > ay)) % 2 = 1
)
SELECT incident_id, x, y, beat_id, located_beat_id,
       CASE WHEN x IS NULL OR y IS NULL OR (x = 0 AND y = 0) THEN 'unplaced'
            WHEN located_beat_id IS NULL THEN 'outside'
            WHEN beat_id IS NULL THEN 'filled'
            WHEN beat_id = located_beat_id THEN 'confirmed'
            ELSE 'corrected' END AS outcome
FROM incidents
LEFT JOIN (SELECT x, y, min(beat_id) AS located_beat_id FROM holding GROUP BY x, y) USING (x, y)
