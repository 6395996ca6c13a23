-- Named orders started in March 2026 (UTC) and each of the five months before.
WITH w AS (
  SELECT (2026 * 12 + 3) - (YEAR(handle_start_time AT TIME ZONE 'UTC') * 12
                            + MONTH(handle_start_time AT TIME ZONE 'UTC')) AS back
  FROM work_order WHERE name IS NOT NULL AND handle_start_time IS NOT NULL
)
SELECT COUNT(*) FILTER (WHERE back = 0) AS m0, COUNT(*) FILTER (WHERE back = 1) AS m1,
       COUNT(*) FILTER (WHERE back = 2) AS m2, COUNT(*) FILTER (WHERE back = 3) AS m3,
       COUNT(*) FILTER (WHERE back = 4) AS m4, COUNT(*) FILTER (WHERE back = 5) AS m5
FROM w
