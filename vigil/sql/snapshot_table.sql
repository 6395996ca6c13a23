-- The alarm table exactly as stored.
SELECT * FROM alarm
