-- Work-order KPIs for 2026-03-14 (UTC).
WITH w AS (SELECT *, CAST(create_time AT TIME ZONE 'UTC' AS DATE) AS cd FROM work_order)
SELECT COUNT(*) FILTER (WHERE state = 1) AS open_orders,
       COUNT(*) FILTER (WHERE predict_start_time >= TIMESTAMPTZ '2026-03-14 00:00:00+00'
                          AND predict_start_time < TIMESTAMPTZ '2026-03-15 00:00:00+00') AS planned_today,
       COUNT(*) FILTER (WHERE type = 4 AND cd >= DATE '2026-03-07') AS alarm_orders_week,
       COUNT(*) FILTER (WHERE type = 4 AND cd BETWEEN DATE '2026-02-28' AND DATE '2026-03-06') AS alarm_orders_prev_week,
       COUNT(*) FILTER (WHERE type = 1 AND cd >= DATE '2026-03-07') AS task_orders_week,
       COUNT(*) FILTER (WHERE type = 1 AND cd BETWEEN DATE '2026-02-28' AND DATE '2026-03-06') AS task_orders_prev_week
FROM w
