WITH m AS (
    SELECT department_name, snapshot_date AS month_end,
           count(DISTINCT employee_sk) FILTER (WHERE is_active) AS closing,
           count(DISTINCT employee_sk) FILTER (WHERE is_new_hire) AS hires,
           count(DISTINCT employee_sk) FILTER (WHERE is_termination) AS leavers
    FROM snapshot_named GROUP BY ALL)
SELECT c.department_name, c.month_end,
       CASE WHEN month(c.month_end) = 1 THEN NULL ELSE p.closing END AS opening,
       c.hires, c.leavers, c.closing
FROM m c LEFT JOIN m p
  ON p.department_name = c.department_name AND p.month_end = last_day((c.month_end - INTERVAL 1 MONTH)::DATE)
