-- Samples in display units (current catalog).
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
)
SELECT seq, family, host, metric, instance, ts,
       CASE WHEN metric = '101_101_104_106_106' THEN value / 1024
            WHEN metric IN ('101_101_107_104_104', '101_101_107_105_105', '101_101_107_106_106') THEN value / 1048576
            ELSE value END AS value
FROM samples
