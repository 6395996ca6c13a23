-- Alarms of 2026-03-14 (UTC) per parent category and level, once per mapping row.
WITH m AS (
  SELECT m.asset_id, COALESCE(p.name, 'Other') AS parent
  FROM asset_category_mapping m LEFT JOIN asset_category l ON l.id = m.asset_category_id
  LEFT JOIN asset_category p ON p.id = l.parent_id
)
SELECT m.parent, a.level_id, COUNT(*) AS n
FROM alarm a JOIN m ON m.asset_id = a.asset_id
WHERE a.level_id IS NOT NULL
  AND a.time_occur >= TIMESTAMPTZ '2026-03-14 00:00:00+00' AND a.time_occur < TIMESTAMPTZ '2026-03-15 00:00:00+00'
GROUP BY m.parent, a.level_id
