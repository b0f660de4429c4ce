WITH people AS (SELECT DISTINCT ON (employee_id) * FROM accepted ORDER BY employee_id, load_date DESC),
latest_pay AS (SELECT DISTINCT ON (rtrim(payroll_id, ' ')) * FROM payroll_records ORDER BY rtrim(payroll_id, ' '), load_date DESC),
paid AS (
    SELECT rtrim(employee_id, ' ') AS employee_id, last_day(pay_date) AS month_end, count(*) AS pay_records, sum(net_pay_usd)::DECIMAL(22, 2) AS net_pay
    FROM latest_pay GROUP BY 1, 2
),
covered AS (
    SELECT last_day(d::DATE) AS month_end
    FROM generate_series((SELECT date_trunc('month', min(pay_date)) FROM latest_pay), (SELECT max(load_date) FROM employee_extracts), INTERVAL 1 MONTH) t(d)
    WHERE last_day(d::DATE) <= (SELECT max(load_date) FROM employee_extracts)
),
found AS (
    SELECT p.employee_id, p.month_end,
           CASE WHEN e.employee_id IS NULL THEN 'unknown_employee' WHEN e.hire_date > p.month_end THEN 'before_hire'
                WHEN e.termination_date < date_trunc('month', p.month_end) THEN 'after_leaving' END AS problem, p.pay_records, p.net_pay
    FROM paid p LEFT JOIN people e USING (employee_id)
    UNION ALL
    SELECT e.employee_id, c.month_end, 'no_pay', 0, NULL
    FROM people e JOIN covered c
      ON e.hire_date <= c.month_end AND (e.termination_date IS NULL OR e.termination_date >= date_trunc('month', c.month_end))
    WHERE NOT EXISTS (SELECT 1 FROM paid p WHERE p.employee_id = e.employee_id AND p.month_end = c.month_end)
)
SELECT * FROM found WHERE problem IS NOT NULL
