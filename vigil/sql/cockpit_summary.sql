-- Cockpit header for 2026-03-14 (UTC): alarms by level and fleet status in one row.
WITH t AS (
  SELECT * FROM alarm
  WHERE time_occur >= TIMESTAMPTZ '2026-03-14 00:00:00+00' AND time_occur < TIMESTAMPTZ '2026-03-15 00:00:00+00'
), a AS (SELECT DISTINCT id FROM asset),
alarmed AS (SELECT DISTINCT asset_id FROM alarm WHERE asset_id IS NOT NULL),
closed_today AS (SELECT DISTINCT asset_id FROM t WHERE status = 2 AND asset_id IS NOT NULL)
SELECT (SELECT COUNT(*) FROM t WHERE level_id = 1) AS level1, (SELECT COUNT(*) FROM t WHERE level_id = 2) AS level2,
       (SELECT COUNT(*) FROM t WHERE level_id = 3) AS level3, (SELECT COUNT(*) FROM t WHERE level_id = 4) AS level4,
       (SELECT COUNT(*) FROM t WHERE level_id BETWEEN 1 AND 4) AS level_total,
       (SELECT COUNT(*) FROM a) AS all_assets,
       (SELECT COUNT(*) FROM a WHERE id NOT IN (SELECT asset_id FROM alarmed)) AS healthy,
       (SELECT COUNT(*) FROM a WHERE id IN (SELECT asset_id FROM alarmed)) AS abnormal,
       (SELECT COUNT(*) FROM a WHERE id NOT IN (SELECT asset_id FROM closed_today)) AS not_closed_today
