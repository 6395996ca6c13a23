-- Every alarm row with its asset's code and name.
SELECT a.code, a.asset_id, a.level_id, a.time_occur, s.code AS asset_code, s.name AS asset_name
FROM alarm a LEFT JOIN asset s ON s.id = a.asset_id
