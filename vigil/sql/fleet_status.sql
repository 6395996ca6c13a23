-- All, healthy and abnormal assets, and assets without an alarm closed on 2026-03-14 (UTC).
WITH a AS (SELECT DISTINCT id FROM asset),
alarmed AS (SELECT DISTINCT asset_id FROM alarm WHERE asset_id IS NOT NULL),
closed_today AS (
  SELECT DISTINCT asset_id FROM alarm
  WHERE status = 2 AND asset_id IS NOT NULL
    AND time_occur >= TIMESTAMPTZ '2026-03-14 00:00:00+00' AND time_occur < TIMESTAMPTZ '2026-03-15 00:00:00+00'
)
SELECT COUNT(*) AS all_assets,
       COUNT(*) FILTER (WHERE id NOT IN (SELECT asset_id FROM alarmed)) AS healthy,
       COUNT(*) FILTER (WHERE id IN (SELECT asset_id FROM alarmed)) AS abnormal,
       COUNT(*) FILTER (WHERE id NOT IN (SELECT asset_id FROM closed_today)) AS not_closed_today
FROM a
