-- Linux memory gauges per host and 2-second window (latest operand by ts, seq).
WITH u AS (SELECT payload, MIN(seq) AS seq FROM metric_feed GROUP BY payload),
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
w AS (
  SELECT host, metric, value, ts, seq, epoch_us(ts) - epoch_us(ts) % 2000000 AS wus
  FROM samples WHERE family = '101_101' AND value IS NOT NULL
    AND metric IN ('101_101_104_101_101', '101_101_104_105_105', '101_101_104_103_103', '101_101_104_104_104')
), l AS (
  SELECT host, wus, metric, arg_max(value, {'t': ts, 's': seq}) AS v, max({'t': ts, 's': seq}) AS st
  FROM w GROUP BY ALL
), g AS (
  SELECT host, wus,
         max(v) FILTER (WHERE metric = '101_101_104_101_101') AS tot,
         max(v) FILTER (WHERE metric = '101_101_104_105_105') AS av,
         max(v) FILTER (WHERE metric = '101_101_104_103_103') AS buf,
         max(v) FILTER (WHERE metric = '101_101_104_104_104') AS cac,
         max(st) AS st, count(*) AS k
  FROM l GROUP BY ALL
), r AS (
  SELECT host, make_timestamp(wus) AS window_start, st,
         [('101_101_104_101_101', round_even(tot / 1024, 4)), ('101_101_104_105_105', round_even(av / 1024, 4)),
          ('101_101_104_103_103', round_even(buf / 1024, 4)), ('101_101_104_104_104', round_even(cac / 1024, 4)),
          ('101_101_104_102_102', round_even((tot - av - buf - cac) / 1024, 4)),
          ('101_101_104_109_109', CASE WHEN tot <> 0 THEN (tot - av - buf - cac) / tot * 100 END),
          ('101_101_104_110_110', CASE WHEN tot <> 0 THEN 100 - (tot - av - buf - cac) / tot * 100 END)] AS items
  FROM g WHERE k = 4
)
SELECT host, window_start, x[1] AS metric, x[2] AS value, st.t AS ts, st.s AS seq
FROM (SELECT host, window_start, st, UNNEST(items) AS x FROM r)
