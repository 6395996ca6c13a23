-- Alarm name, level label and confirmation time.
SELECT code, name,
       CASE level_id WHEN 1 THEN 'minor' WHEN 2 THEN 'moderate' WHEN 3 THEN 'severe' WHEN 4 THEN 'disaster' END
         AS level_label,
       confirm_time
FROM alarm
