-- Metric messages that cannot become samples, one per offset, with the first rule they break.
WITH u AS (SELECT DISTINCT seq, received_at, payload FROM metric_feed),
j AS (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM u),
f AS (
  SELECT *, TRIM(doc->>'$.host') AS host, TRIM(doc->>'$.code') AS code, doc->>'$.time' AS t FROM j
), p AS (
  SELECT *, list_transform(string_split(split_part(code, '.', 1), '_'), lambda x: TRIM(x)) AS parts,
         CASE WHEN regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) <= 253402300799999 THEN 1
              WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 1 END AS time_ok
  FROM f
), r AS (
  SELECT seq, received_at, payload,
         CASE WHEN payload IS NULL OR TRIM(payload) = '' THEN 'empty'
              WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'invalid_json'
              WHEN host IS NULL OR host = '' THEN 'missing_host'
              WHEN code IS NULL THEN 'missing_code'
              WHEN len(parts) <> 5 OR list_contains(parts, '') THEN 'bad_code'
              WHEN time_ok IS NULL THEN 'bad_time' END AS reason
  FROM p
)
SELECT * FROM r WHERE reason IS NOT NULL
