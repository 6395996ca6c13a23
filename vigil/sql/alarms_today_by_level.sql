-- Alarms of 2026-03-14 (UTC) per level and their sum.
WITH t AS (
  SELECT * FROM alarm
  WHERE time_occur >= TIMESTAMPTZ '2026-03-14 00:00:00+00' AND time_occur < TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
SELECT COUNT(*) FILTER (WHERE level_id = 1) AS level1, COUNT(*) FILTER (WHERE level_id = 2) AS level2,
       COUNT(*) FILTER (WHERE level_id = 3) AS level3, COUNT(*) FILTER (WHERE level_id = 4) AS level4,
       COUNT(*) FILTER (WHERE level_id BETWEEN 1 AND 4) AS total
FROM t
