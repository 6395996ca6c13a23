-- Alarm and usage figures per parent category side by side.
WITH m AS (
  SELECT m.asset_id, COALESCE(p.name, 'Other') AS parent
  FROM asset_category_mapping m LEFT JOIN asset_category l ON l.id = m.asset_category_id
  LEFT JOIN asset_category p ON p.id = l.parent_id
), a AS (SELECT DISTINCT ON (id) id, status FROM asset),
closed AS (SELECT DISTINCT asset_id FROM alarm WHERE status = 2 AND asset_id IS NOT NULL),
g AS (
  SELECT parent, COUNT(*) AS mappings,
         COUNT(*) FILTER (WHERE m.asset_id NOT IN (SELECT asset_id FROM closed)) AS unclosed,
         COUNT(*) FILTER (WHERE a.status = 0) AS in_use, COUNT(*) FILTER (WHERE a.status = 2) AS offline
  FROM m LEFT JOIN a ON a.id = m.asset_id GROUP BY parent
)
SELECT parent, mappings, unclosed,
       CAST(((2000 * unclosed + mappings) // (2 * mappings)) / 1000.0 AS DECIMAL(10, 3)) AS ratio,
       in_use, offline,
       CAST(((2000 * offline + mappings) // (2 * mappings)) / 1000.0 AS DECIMAL(10, 3)) AS offline_ratio
FROM g
