-- Device log lines split into time, device, level, hostname, message and all cause lines.
WITH u AS (SELECT DISTINCT seq, line FROM log_feed),
p AS (SELECT seq, string_split(line, '$CAUSE$') AS pieces FROM u),
f AS (SELECT seq, pieces, string_split(pieces[1], '$$') AS fl FROM p)
SELECT seq,
       CASE WHEN regexp_full_match(TRIM(fl[1]),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})')
            THEN TRY_CAST(TRY_CAST(TRIM(fl[1]) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS ts,
       TRIM(fl[1]) AS raw_time, TRIM(fl[2]) AS device, TRIM(fl[3]) AS level, TRIM(fl[4]) AS hostname,
       TRIM(array_to_string(list_slice(fl, 5, len(fl)), '$$')) AS message,
       CASE WHEN len(pieces) > 1
            THEN array_to_string(list_transform(list_slice(pieces, 2, len(pieces)), lambda x: TRIM(x)), chr(10)) END
         AS cause
FROM f WHERE len(fl) >= 5
