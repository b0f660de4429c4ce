WITH v AS (
    SELECT *, lag(effective_end_date) OVER (PARTITION BY employee_id ORDER BY effective_start_date, employee_sk)
              AS prev_end
    FROM dim_employee_history)
SELECT DISTINCT employee_id, problem FROM (
    SELECT employee_id, 'gap' AS problem FROM v WHERE effective_start_date > prev_end
    UNION ALL SELECT employee_id, 'overlap' FROM v WHERE effective_start_date < prev_end
    UNION ALL SELECT employee_id, 'open_end_not_current' FROM v
              WHERE effective_end_date = DATE '9999-12-31' AND NOT is_current
    UNION ALL SELECT employee_id, 'no_current' FROM v GROUP BY employee_id
              HAVING count(*) FILTER (WHERE is_current) = 0
    UNION ALL SELECT employee_id, 'many_current' FROM v GROUP BY employee_id
              HAVING count(*) FILTER (WHERE is_current) > 1
    UNION ALL SELECT employee_id, 'first_not_backdated' FROM v GROUP BY employee_id
              HAVING min(effective_start_date) <> DATE '1900-01-01') p
