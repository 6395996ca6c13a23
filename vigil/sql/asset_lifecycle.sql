-- Assets due for maintenance or retirement within six months of 2026-03-14 12:00 UTC.
WITH a AS (
  SELECT DISTINCT ON (id) id, maintenance_time AT TIME ZONE 'UTC' AS m, waste_time AT TIME ZONE 'UTC' AS w
  FROM asset
), f AS (
  SELECT (m - INTERVAL 6 MONTH <= TIMESTAMP '2026-03-14 12:00:00' AND TIMESTAMP '2026-03-14 12:00:00' <= m) AS dm,
         (w - INTERVAL 6 MONTH <= TIMESTAMP '2026-03-14 12:00:00' AND TIMESTAMP '2026-03-14 12:00:00' <= w) AS dw
  FROM a
)
SELECT COUNT(*) FILTER (WHERE dm) AS due_maintenance, COUNT(*) FILTER (WHERE dw) AS due_retirement,
       COUNT(*) AS all_assets,
       COUNT(*) - COUNT(*) FILTER (WHERE dm) - COUNT(*) FILTER (WHERE dw) AS sound
FROM f
