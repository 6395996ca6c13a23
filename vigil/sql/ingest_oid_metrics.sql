-- Polled items as typed samples: one per distinct payload text, with its smallest offset.
WITH u AS (SELECT payload, MIN(seq) AS seq FROM oid_feed GROUP BY payload),
j AS (SELECT seq, TRY_CAST(payload AS JSON) AS doc FROM u),
f AS (
  SELECT seq, TRIM(doc->>'$.ip') AS ip, TRIM(doc->>'$.host') AS host, TRIM(doc->>'$.oid') AS oid,
         doc->>'$.name' AS name, doc->>'$.english' AS name_en, TRY_CAST(doc->>'$.id' AS BIGINT) AS item_id,
         TRY_CAST(doc->>'$.clock' AS BIGINT) AS clock, doc->>'$.value' AS raw_value,
         TRIM(doc->>'$.value') AS tv
  FROM j WHERE json_type(doc) = 'OBJECT'
)
SELECT ip, host, oid, name, name_en, item_id, make_timestamp(clock * 1000000) AS ts, seq, raw_value,
       CASE WHEN regexp_full_match(tv, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(tv AS DOUBLE)) THEN TRY_CAST(tv AS DOUBLE) END AS value
FROM f WHERE ip IS NOT NULL AND ip <> '' AND clock IS NOT NULL AND abs(clock) <= 253402300799
