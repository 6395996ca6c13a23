-- Every raw metric message keyed by its offset.
SELECT DISTINCT CAST(seq AS VARCHAR) AS row_key, payload AS value, received_at FROM metric_feed
