-- Per root category: distinct alarmed assets mapped directly to it.
SELECT r.name AS root, COUNT(DISTINCT m.asset_id) AS n
FROM asset_category_mapping m JOIN asset_category r ON r.id = m.asset_category_id AND r.parent_id = 0
WHERE m.asset_id IN (SELECT asset_id FROM alarm WHERE asset_id IS NOT NULL)
GROUP BY r.name
