-- Alarms of 2026-03-14 (UTC) and the assets without one.
WITH t AS (
  SELECT * FROM alarm
  WHERE time_occur >= TIMESTAMPTZ '2026-03-14 00:00:00+00' AND time_occur < TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
SELECT (SELECT COUNT(*) FROM t) AS alarms_today,
       (SELECT COUNT(DISTINCT id) FROM asset
        WHERE id NOT IN (SELECT asset_id FROM t WHERE asset_id IS NOT NULL)) AS quiet_assets
