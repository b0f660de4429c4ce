SELECT transfer_date, from_department, to_department, count(*) AS transfers FROM (
    SELECT effective_start_date AS transfer_date,
           lag(department_id) OVER w AS from_department, department_id AS to_department,
           lag(employee_sk) OVER w AS prev_sk
    FROM dim_employee_history WINDOW w AS (PARTITION BY employee_id ORDER BY employee_sk)) t
WHERE prev_sk IS NOT NULL AND from_department IS DISTINCT FROM to_department
GROUP BY ALL
