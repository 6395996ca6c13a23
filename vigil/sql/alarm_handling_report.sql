-- Alarms of 2026-03-13 (UTC) per level and type: new, unhandled and handled.
SELECT level_id, type_id, COUNT(*) AS new_count,
       COUNT(*) FILTER (WHERE status IS NOT NULL AND status <> 2) AS unhandled,
       COUNT(*) - COUNT(*) FILTER (WHERE status IS NOT NULL AND status <> 2) AS handled
FROM alarm
WHERE time_occur >= TIMESTAMPTZ '2026-03-13 00:00:00+00' AND time_occur < TIMESTAMPTZ '2026-03-14 00:00:00+00'
GROUP BY level_id, type_id
