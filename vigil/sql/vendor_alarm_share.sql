-- Per vendor: ever-alarmed assets, all assets, and alarmed over assets alarmed on 2026-03-14 (UTC).
WITH period AS (
  SELECT COUNT(DISTINCT asset_id) AS p FROM alarm
  WHERE asset_id IS NOT NULL
    AND time_occur >= TIMESTAMPTZ '2026-03-14 00:00:00+00' AND time_occur < TIMESTAMPTZ '2026-03-15 00:00:00+00'
), a AS (
  SELECT DISTINCT ON (a.id) a.id, NULLIF(TRIM(v.name), '') AS vendor
  FROM asset a JOIN manufacturer v ON v.id = a.manufacturer_id
), g AS (
  SELECT vendor, COUNT(*) FILTER (WHERE id IN (SELECT asset_id FROM alarm WHERE asset_id IS NOT NULL)) AS alarmed,
         COUNT(*) AS assets
  FROM a WHERE vendor IS NOT NULL GROUP BY vendor
)
SELECT vendor, alarmed, assets,
       CASE WHEN p = 0 THEN CAST(0 AS DECIMAL(12, 3))
            ELSE CAST(((2000 * alarmed + p) // (2 * p)) / 1000.0 AS DECIMAL(12, 3)) END AS share
FROM g, period WHERE alarmed > 0
