-- Named alarms per parent category, leaf category and vendor over all time, zeros included.
WITH per AS (
  SELECT asset_id, COUNT(*) AS n FROM alarm WHERE name IS NOT NULL AND asset_id IS NOT NULL GROUP BY asset_id
), a AS (
  SELECT DISTINCT ON (a.id) a.id, v.name AS vendor
  FROM asset a LEFT JOIN manufacturer v ON v.id = a.manufacturer_id
)
SELECT COALESCE(p.name, 'Other') AS parent, COALESCE(l.name, 'Other') AS leaf,
       COALESCE(a.vendor, 'Other') AS vendor, CAST(COALESCE(SUM(per.n), 0) AS BIGINT) AS alarms
FROM asset_category_mapping m LEFT JOIN asset_category l ON l.id = m.asset_category_id
LEFT JOIN asset_category p ON p.id = l.parent_id
LEFT JOIN a ON a.id = m.asset_id
LEFT JOIN per ON per.asset_id = m.asset_id
GROUP BY 1, 2, 3
