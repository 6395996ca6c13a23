-- Daily backlog per level and type from 2026-03-01 to 2026-03-14 (UTC).
WITH daily AS (
  SELECT CAST(time_occur AT TIME ZONE 'UTC' AS DATE) AS day, level_id, type_id, COUNT(*) AS new_count,
         COUNT(*) FILTER (WHERE status IS NOT NULL AND status <> 2) AS unhandled
  FROM alarm
  WHERE time_occur >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND time_occur < TIMESTAMPTZ '2026-03-15 00:00:00+00'
  GROUP BY 1, 2, 3
), keys AS (SELECT level_id, type_id, MIN(day) AS first_day FROM daily GROUP BY 1, 2),
grid AS (
  SELECT k.level_id, k.type_id, CAST(g.d AS DATE) AS day
  FROM keys k, generate_series(CAST(k.first_day AS TIMESTAMP), TIMESTAMP '2026-03-14', INTERVAL 1 DAY) g(d)
), j AS (
  SELECT g.day, g.level_id, g.type_id, COALESCE(d.new_count, 0) AS new_count,
         COALESCE(d.unhandled, 0) AS unhandled
  FROM grid g LEFT JOIN daily d ON d.day = g.day AND d.level_id IS NOT DISTINCT FROM g.level_id
                                 AND d.type_id IS NOT DISTINCT FROM g.type_id
)
SELECT day, level_id, type_id, new_count, unhandled, new_count - unhandled AS handled,
       CAST(SUM(unhandled) OVER (PARTITION BY level_id, type_id ORDER BY day) AS BIGINT) AS backlog
FROM j
