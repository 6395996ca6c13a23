-- One threshold row per host and metric: lowest asset, latest rule per level (then lowest threshold).
WITH s AS (
  SELECT id, alarm_level, up_time, list_distinct(list_filter(asset_ids, lambda x: x IS NOT NULL)) AS ids
  FROM alarm_strategy WHERE is_enable = 1
), e AS (
  SELECT id, alarm_level, up_time, UNNEST(CASE WHEN len(ids) = 0 THEN [NULL::BIGINT] ELSE ids END) AS asset_id FROM s
),
rules AS (
SELECT t.id AS trigger_id, t.strategy_id, e.asset_id, a.ipv4, a.code AS asset_code, a.name AS asset_name,
       t.code, t.indice_id, t.number, t.unit, t.trigger_kind, t.trigger_name, e.alarm_level, e.up_time
FROM strategy_trigger t JOIN e ON e.id = t.strategy_id LEFT JOIN asset a ON a.id = e.asset_id
WHERE t.code <> '' AND t.comparator = '>'
),
r AS (
  SELECT *, TRIM(ipv4) AS host, TRIM(code) AS metric FROM rules
  WHERE ipv4 IS NOT NULL AND number IS NOT NULL AND alarm_level BETWEEN 1 AND 4
), first_asset AS (
  SELECT * FROM r QUALIFY asset_id = min(asset_id) OVER (PARTITION BY host, metric)
), th AS (
  SELECT host, metric, min(asset_id) AS asset_id, min(indice_id) AS indicator_id,
         min(asset_code) AS asset_code, min(asset_name) AS asset_name,
         arg_max(number, {'u': up_time, 'n': -number}) FILTER (WHERE alarm_level = 1) AS t1,
         arg_max(number, {'u': up_time, 'n': -number}) FILTER (WHERE alarm_level = 2) AS t2,
         arg_max(number, {'u': up_time, 'n': -number}) FILTER (WHERE alarm_level = 3) AS t3,
         arg_max(number, {'u': up_time, 'n': -number}) FILTER (WHERE alarm_level = 4) AS t4
  FROM first_asset GROUP BY host, metric
)
SELECT * FROM th
