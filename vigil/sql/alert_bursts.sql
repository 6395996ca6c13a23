-- Non-overlapping bursts of 3 alerts within 10 s per host and metric, by walking each sequence.
WITH RECURSIVE u AS (SELECT payload, MIN(seq) AS seq FROM metric_feed GROUP BY payload),
j AS (
  SELECT seq, payload, TRY_CAST(payload AS JSON) AS doc FROM u
  WHERE payload IS NOT NULL AND TRIM(payload) <> ''
), f AS (
  SELECT seq, doc,
         TRIM(doc->>'$.host') AS host,
         TRIM(doc->>'$.code') AS code,
         doc->>'$.time' AS t,
         doc->>'$.value' AS raw_value,
         COALESCE(doc->>'$.nameCN', doc->>'$.name_CN') AS name_local,
         COALESCE(doc->>'$.nameEN', doc->>'$.name_EN') AS name_en
  FROM j WHERE json_type(doc) = 'OBJECT'
), p AS (
  SELECT *,
         list_transform(string_split(split_part(code, '.', 1), '_'), lambda x: TRIM(x)) AS parts,
         CASE WHEN strpos(code, '.') > 0 THEN TRIM(substr(code, strpos(code, '.') + 1)) END AS inst,
         CASE WHEN regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) <= 253402300799999
                THEN make_timestamp(TRY_CAST(t AS BIGINT) * 1000)
              WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S') END AS ts,
         TRIM(raw_value) AS tv
  FROM f WHERE host IS NOT NULL AND host <> '' AND code IS NOT NULL
),
samples AS (
SELECT parts[1] || '_' || parts[2] AS family, host, array_to_string(parts, '_') AS metric,
       CASE WHEN inst NOT IN ('', '000') THEN inst END AS instance,
       name_local, name_en, ts, seq, raw_value,
       CASE WHEN regexp_full_match(tv, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(tv AS DOUBLE)) THEN TRY_CAST(tv AS DOUBLE) END AS value
FROM p
WHERE len(parts) = 5 AND NOT list_contains(parts, '') AND ts IS NOT NULL
),
s AS (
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
),
g AS (
  SELECT s.host, s.metric, s.instance, s.name_local, s.ts, s.seq, s.raw_value,
         CASE WHEN s.metric = '101_101_104_106_106' THEN s.value / 1024
              WHEN s.metric IN ('101_101_107_104_104', '101_101_107_105_105', '101_101_107_106_106')
                THEN s.value / 1048576 ELSE s.value END AS value,
         th.asset_id, th.indicator_id, th.asset_code, th.asset_name, th.t1, th.t2, th.t3, th.t4
  FROM samples s JOIN th ON th.host = s.host AND th.metric = s.metric WHERE s.value IS NOT NULL
), l AS (
  SELECT *, CASE
    WHEN t1 IS NOT NULL AND value >= t1 AND (COALESCE(t2, t3, t4) IS NULL OR value < COALESCE(t2, t3, t4)) THEN 1
    WHEN t2 IS NOT NULL AND value >= t2 AND (COALESCE(t3, t4) IS NULL OR value < COALESCE(t3, t4)) THEN 2
    WHEN t3 IS NOT NULL AND value >= t3 AND (t4 IS NULL OR value < t4) THEN 3
    WHEN t4 IS NOT NULL AND value >= t4 THEN 4 END AS level
  FROM g
),
alerts AS (
SELECT host, metric, instance, name_local, ts, seq, raw_value, value, asset_id, indicator_id, asset_code,
       asset_name, level, [t1, t2, t3, t4][level] AS threshold
FROM l WHERE level IS NOT NULL
),
a AS (
  SELECT host, metric, instance, ts, seq, level, value, asset_id,
         row_number() OVER (PARTITION BY host, metric ORDER BY ts, seq) - 1 AS pos,
         lead(ts, 2) OVER (PARTITION BY host, metric ORDER BY ts, seq) AS last_ts
  FROM alerts
), c AS (
  SELECT *, last_ts IS NOT NULL AND epoch_us(last_ts) - epoch_us(ts) < 10000000 AS cand FROM a
), walk(host, metric, pos) AS (
  SELECT host, metric, pos FROM c WHERE pos = 0
  UNION ALL
  SELECT w.host, w.metric, CASE WHEN c.cand THEN w.pos + 3 ELSE w.pos + 1 END
  FROM walk w JOIN c ON c.host = w.host AND c.metric = w.metric AND c.pos = w.pos
)
SELECT c.host, c.metric, c.instance, c.ts, c.seq, c.level, c.value, c.asset_id, c.last_ts
FROM c JOIN walk ON walk.host = c.host AND walk.metric = c.metric AND walk.pos = c.pos
WHERE c.cand
