-- Per fully located rack: healthy and abnormal assets.
WITH counts AS (SELECT DISTINCT asset_id FROM alarm WHERE asset_id IS NOT NULL),
a AS (
  SELECT DISTINCT ON (id) id, NULLIF(TRIM(room), '') AS room, NULLIF(TRIM(zone), '') AS zone,
         NULLIF(TRIM(rack), '') AS rack
  FROM asset
)
SELECT room, zone, rack, COUNT(*) FILTER (WHERE c.asset_id IS NULL) AS healthy,
       COUNT(*) FILTER (WHERE c.asset_id IS NOT NULL) AS abnormal
FROM a LEFT JOIN counts c ON c.asset_id = a.id
WHERE room IS NOT NULL AND zone IS NOT NULL AND rack IS NOT NULL
GROUP BY room, zone, rack
