-- Per parent and level: distinct leaf categories with alarms on unclosed assets.
WITH m AS (
  SELECT m.asset_id, m.asset_category_id AS leaf_id, COALESCE(p.name, 'Other') AS parent
  FROM asset_category_mapping m LEFT JOIN asset_category l ON l.id = m.asset_category_id
  LEFT JOIN asset_category p ON p.id = l.parent_id
), closed AS (SELECT DISTINCT asset_id FROM alarm WHERE status = 2 AND asset_id IS NOT NULL)
SELECT m.parent, a.level_id, COUNT(DISTINCT m.leaf_id) AS leaves
FROM alarm a JOIN m ON m.asset_id = a.asset_id
WHERE a.level_id IS NOT NULL AND a.asset_id NOT IN (SELECT asset_id FROM closed)
GROUP BY m.parent, a.level_id
