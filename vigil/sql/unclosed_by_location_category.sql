-- Distinct unclosed assets per room and category name.
WITH closed AS (SELECT DISTINCT asset_id FROM alarm WHERE status = 2 AND asset_id IS NOT NULL),
a AS (SELECT DISTINCT ON (id) id, NULLIF(TRIM(room), '') AS room FROM asset)
SELECT a.room, c.name AS category, COUNT(DISTINCT a.id) AS unclosed
FROM a JOIN asset_category_mapping m ON m.asset_id = a.id
JOIN asset_category c ON c.id = m.asset_category_id
WHERE a.id NOT IN (SELECT asset_id FROM closed) AND a.room IS NOT NULL AND c.name IS NOT NULL
GROUP BY a.room, c.name
