WITH counts AS (
    SELECT district_id, isodow(occurred_at) AS weekday, hour, count(*) AS incidents, count(*) FILTER (arrest) AS arrests
    FROM ${reports.unshifted_incidents}
    WHERE occurred_at IS NOT NULL
    GROUP BY ALL
), slots AS (
    SELECT district_id, sum(incidents) AS total, unnest(range(168)) AS slot FROM counts GROUP BY district_id
)
SELECT slots.district_id, (slot // 24 + 1)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour,
       coalesce(incidents, 0) AS incident_count, coalesce(arrests, 0) AS arrest_count, incident_count / total AS share
FROM slots
LEFT JOIN counts
  ON counts.district_id IS NOT DISTINCT FROM slots.district_id AND (counts.weekday - 1) * 24 + counts.hour = slot
