-- Metric feed rows received at or after 2026-03-10 00:00 UTC, one per offset.
SELECT DISTINCT seq, topic_partition, received_at, payload FROM metric_feed
WHERE received_at >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
