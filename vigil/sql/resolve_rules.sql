-- Triggers of enabled strategies with comparator '>' and a code, one row per distinct listed asset.
WITH s AS (
  SELECT id, alarm_level, up_time, list_distinct(list_filter(asset_ids, lambda x: x IS NOT NULL)) AS ids
  FROM alarm_strategy WHERE is_enable = 1
), e AS (
  SELECT id, alarm_level, up_time, UNNEST(CASE WHEN len(ids) = 0 THEN [NULL::BIGINT] ELSE ids END) AS asset_id FROM s
)
SELECT t.id AS trigger_id, t.strategy_id, e.asset_id, a.ipv4, a.code AS asset_code, a.name AS asset_name,
       t.code, t.indice_id, t.number, t.unit, t.trigger_kind, t.trigger_name, e.alarm_level, e.up_time
FROM strategy_trigger t JOIN e ON e.id = t.strategy_id LEFT JOIN asset a ON a.id = e.asset_id
WHERE t.code <> '' AND t.comparator = '>'
