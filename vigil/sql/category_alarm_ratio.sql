-- Per parent category: unclosed mappings, all mappings and their ratio.
WITH m AS (
  SELECT m.asset_id, COALESCE(p.name, 'Other') AS parent
  FROM asset_category_mapping m LEFT JOIN asset_category l ON l.id = m.asset_category_id
  LEFT JOIN asset_category p ON p.id = l.parent_id
), closed AS (SELECT DISTINCT asset_id FROM alarm WHERE status = 2 AND asset_id IS NOT NULL),
g AS (
  SELECT parent, COUNT(*) FILTER (WHERE asset_id NOT IN (SELECT asset_id FROM closed)) AS unclosed,
         COUNT(*) AS mappings
  FROM m GROUP BY parent
)
SELECT parent, unclosed, mappings,
       CAST(((2000 * unclosed + mappings) // (2 * mappings)) / 1000.0 AS DECIMAL(10, 3)) AS ratio
FROM g
