-- Per assignee job number: coded orders per type.
SELECT s.job_number,
       COUNT(*) FILTER (WHERE w.type = 1 AND w.code IS NOT NULL) AS type1,
       COUNT(*) FILTER (WHERE w.type = 2 AND w.code IS NOT NULL) AS type2,
       COUNT(*) FILTER (WHERE w.type = 3 AND w.code IS NOT NULL) AS type3,
       COUNT(*) FILTER (WHERE w.type = 4 AND w.code IS NOT NULL) AS type4,
       COUNT(*) FILTER (WHERE w.type = 5 AND w.code IS NOT NULL) AS type5,
       COUNT(*) FILTER (WHERE w.type = 6 AND w.code IS NOT NULL) AS type6,
       COUNT(*) FILTER (WHERE w.type = 7 AND w.code IS NOT NULL) AS type7
FROM work_order w JOIN (SELECT DISTINCT job_number FROM staff) s ON s.job_number = w.designate_id
GROUP BY s.job_number
