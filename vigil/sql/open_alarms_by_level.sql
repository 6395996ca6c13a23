-- Alarms not closed per level and their sum.
SELECT COUNT(*) FILTER (WHERE level_id = 1) AS open_level1, COUNT(*) FILTER (WHERE level_id = 2) AS open_level2,
       COUNT(*) FILTER (WHERE level_id = 3) AS open_level3, COUNT(*) FILTER (WHERE level_id = 4) AS open_level4,
       COUNT(*) FILTER (WHERE level_id BETWEEN 1 AND 4) AS open_total
FROM alarm WHERE status IS NOT NULL AND status <> 2
