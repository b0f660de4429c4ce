WITH cur AS (SELECT * FROM dim_employee_history WHERE is_current)
SELECT manager_id, count(*) AS direct_reports,
       EXISTS (SELECT 1 FROM cur c2 WHERE c2.employee_id = cur.manager_id) AS manager_known
FROM cur WHERE manager_id IS NOT NULL GROUP BY manager_id
