-- Mappings per parent and leaf category.
SELECT COALESCE(p.name, 'Other') AS parent, COALESCE(l.name, 'Other') AS leaf, COUNT(*) AS n
FROM asset_category_mapping m LEFT JOIN asset_category l ON l.id = m.asset_category_id
LEFT JOIN asset_category p ON p.id = l.parent_id
GROUP BY 1, 2
