-- Orders whose handling started on 2026-03-14 (UTC), and the change orders among them.
SELECT COUNT(*) AS orders_today, COUNT(*) FILTER (WHERE type = 2) AS change_orders_today
FROM work_order
WHERE handle_start_time >= TIMESTAMPTZ '2026-03-14 00:00:00+00'
  AND handle_start_time < TIMESTAMPTZ '2026-03-15 00:00:00+00'
