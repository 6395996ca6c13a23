-- Per room, zone and rack with zone and room subtotals: assets, healthy, unclosed, healthy share.
WITH counts AS (
  SELECT asset_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 2) AS closed
  FROM alarm WHERE asset_id IS NOT NULL GROUP BY asset_id
), a AS (
  SELECT DISTINCT ON (id) id, NULLIF(TRIM(room), '') AS room, NULLIF(TRIM(zone), '') AS zone,
         NULLIF(TRIM(rack), '') AS rack
  FROM asset
), f AS (
  SELECT a.room, a.zone, a.rack, c.n IS NULL AS healthy, COALESCE(c.closed, 0) = 0 AS unclosed
  FROM a LEFT JOIN counts c ON c.asset_id = a.id
  WHERE a.room IS NOT NULL AND a.zone IS NOT NULL AND a.rack IS NOT NULL
), g AS (
  SELECT room, zone, rack, COUNT(*) AS assets, COUNT(*) FILTER (WHERE healthy) AS healthy,
         COUNT(*) FILTER (WHERE unclosed) AS unclosed, GROUPING(room, zone, rack) AS gid
  FROM f GROUP BY ROLLUP (room, zone, rack)
)
SELECT room, zone, rack, assets, healthy, unclosed,
       CAST(((2000 * healthy + assets) // (2 * assets)) / 1000.0 AS DECIMAL(10, 3)) AS ratio
FROM g WHERE gid <> 7
