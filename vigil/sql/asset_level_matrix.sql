-- Per located asset with alarms of level 1-4: its alarm counts per level.
WITH c AS (
  SELECT asset_id,
         COUNT(*) FILTER (WHERE level_id = 1) AS level1, COUNT(*) FILTER (WHERE level_id = 2) AS level2,
         COUNT(*) FILTER (WHERE level_id = 3) AS level3, COUNT(*) FILTER (WHERE level_id = 4) AS level4
  FROM alarm WHERE asset_id IS NOT NULL AND level_id BETWEEN 1 AND 4 GROUP BY asset_id
), a AS (
  SELECT DISTINCT ON (id) id, name, ipv4, NULLIF(TRIM(room), '') AS room, NULLIF(TRIM(zone), '') AS zone,
         NULLIF(TRIM(rack), '') AS rack
  FROM asset
)
SELECT a.id AS asset_id, a.name, a.ipv4, a.room, a.zone, a.rack, c.level1, c.level2, c.level3, c.level4
FROM a JOIN c ON c.asset_id = a.id
WHERE a.room IS NOT NULL AND a.zone IS NOT NULL AND a.rack IS NOT NULL
