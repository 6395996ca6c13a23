-- Share of all mappings under the five asset classes as '12.50%' text.
WITH m AS (
  SELECT COALESCE(p.name, 'Other') AS parent
  FROM asset_category_mapping m LEFT JOIN asset_category l ON l.id = m.asset_category_id
  LEFT JOIN asset_category p ON p.id = l.parent_id
), classes(parent) AS (VALUES ('Host'), ('Physical'), ('Security'), ('Storage'), ('Infrastructure')),
c AS (
  SELECT k.parent, (SELECT COUNT(*) FROM m WHERE m.parent = k.parent) AS x, (SELECT COUNT(*) FROM m) AS n
  FROM classes k
)
SELECT parent, CASE WHEN x > 0 THEN printf('%.2f%%', ((20000 * x + n) // (2 * n)) / 100.0) END AS share FROM c
