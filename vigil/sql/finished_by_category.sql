-- Per order code: orders finished on or after 2026-03-14 (UTC), all orders, category name.
WITH g AS (
  SELECT code, COUNT(*) FILTER (WHERE handle_finish_time >= TIMESTAMPTZ '2026-03-14 00:00:00+00') AS finished,
         COUNT(*) AS total
  FROM work_order WHERE code IS NOT NULL GROUP BY code
), names AS (SELECT code, MIN(name) AS name FROM asset_category WHERE code IS NOT NULL GROUP BY code)
SELECT g.code, names.name, g.finished, g.total FROM g LEFT JOIN names ON names.code = g.code
WHERE g.finished > 0
