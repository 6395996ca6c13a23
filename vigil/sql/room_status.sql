-- Per room: healthy and unclosed assets.
WITH counts AS (
  SELECT asset_id, COUNT(*) FILTER (WHERE status = 2) AS closed FROM alarm
  WHERE asset_id IS NOT NULL GROUP BY asset_id
), a AS (SELECT DISTINCT ON (id) id, NULLIF(TRIM(room), '') AS room FROM asset)
SELECT room, COUNT(*) FILTER (WHERE c.asset_id IS NULL) AS healthy,
       COUNT(*) FILTER (WHERE COALESCE(c.closed, 0) = 0) AS unclosed
FROM a LEFT JOIN counts c ON c.asset_id = a.id
WHERE room IS NOT NULL GROUP BY room
