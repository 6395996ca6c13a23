-- Share of all work orders per type 1-7 as '12.50%' text.
WITH c AS (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE type = 1) AS t1, COUNT(*) FILTER (WHERE type = 2) AS t2,
         COUNT(*) FILTER (WHERE type = 3) AS t3, COUNT(*) FILTER (WHERE type = 4) AS t4,
         COUNT(*) FILTER (WHERE type = 5) AS t5, COUNT(*) FILTER (WHERE type = 6) AS t6,
         COUNT(*) FILTER (WHERE type = 7) AS t7
  FROM work_order
)
SELECT CASE WHEN t1 > 0 THEN printf('%.2f%%', ((20000 * t1 + n) // (2 * n)) / 100.0) END AS type1,
       CASE WHEN t2 > 0 THEN printf('%.2f%%', ((20000 * t2 + n) // (2 * n)) / 100.0) END AS type2,
       CASE WHEN t3 > 0 THEN printf('%.2f%%', ((20000 * t3 + n) // (2 * n)) / 100.0) END AS type3,
       CASE WHEN t4 > 0 THEN printf('%.2f%%', ((20000 * t4 + n) // (2 * n)) / 100.0) END AS type4,
       CASE WHEN t5 > 0 THEN printf('%.2f%%', ((20000 * t5 + n) // (2 * n)) / 100.0) END AS type5,
       CASE WHEN t6 > 0 THEN printf('%.2f%%', ((20000 * t6 + n) // (2 * n)) / 100.0) END AS type6,
       CASE WHEN t7 > 0 THEN printf('%.2f%%', ((20000 * t7 + n) // (2 * n)) / 100.0) END AS type7
FROM c
