-- Operating-system share of alarmed assets per room and zone.
WITH a AS (
  SELECT DISTINCT ON (id) id, NULLIF(TRIM(room), '') AS room, NULLIF(TRIM(zone), '') AS zone, system
  FROM asset
), g AS (
  SELECT room, zone, system, COUNT(*) AS n FROM a
  WHERE id IN (SELECT asset_id FROM alarm WHERE asset_id IS NOT NULL)
    AND room IS NOT NULL AND zone IS NOT NULL
  GROUP BY room, zone, system
)
SELECT room, zone, system, n,
       CAST(((2000 * n + t) // (2 * t)) / 1000.0 AS DECIMAL(10, 3)) AS share
FROM (SELECT *, SUM(n) OVER (PARTITION BY room, zone) AS t FROM g)
