WITH all_months AS (SELECT last_day(CAST(m AS DATE)) AS a FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2030-12-01', INTERVAL 1 MONTH) t(m)),
hm AS (
    SELECT department_name, snapshot_date AS m,
           nullif(count(DISTINCT employee_sk) FILTER (WHERE is_active), 0) AS active_headcount,
           nullif(count(DISTINCT employee_sk) FILTER (WHERE is_active AND is_new_hire), 0) AS new_hires,
           nullif(count(DISTINCT employee_sk) FILTER (WHERE is_termination), 0) AS terminations,
           avg(tenure_days) FILTER (WHERE is_active) / 365.0 AS avg_tenure_years, avg(tenure_days) AS avg_tenure_days
    FROM snapshot_named GROUP BY 1, 2
),
pm AS (
    SELECT department_name, last_day(make_date(pay_year, pay_month, 1)) AS m, sum(gross_pay)::DOUBLE AS cost, sum(net_pay)::DOUBLE AS net,
           sum(overtime_pay)::DOUBLE AS overtime, sum(deductions)::DOUBLE AS deductions, count(DISTINCT employee_sk) AS paid
    FROM payroll_named GROUP BY 1, 2
),
per_date AS (SELECT department_name, snapshot_date AS d, count(DISTINCT employee_sk) AS n FROM snapshot_named WHERE is_active GROUP BY 1, 2),
heads AS (
    SELECT department_name, a, avg(n) AS v FROM all_months JOIN per_date ON d BETWEEN (a - INTERVAL 11 MONTH)::DATE AND a GROUP BY 1, 2
),
leavers AS (
    SELECT department_name, a, count(DISTINCT employee_sk) AS v, nullif(count(DISTINCT employee_sk) FILTER (WHERE year(snapshot_date) = year(a)), 0) AS ytd
    FROM all_months JOIN snapshot_named ON is_termination AND snapshot_date BETWEEN (a - INTERVAL 11 MONTH)::DATE AND a GROUP BY 1, 2
),
vals AS (
    SELECT * FROM (
        SELECT 'active_headcount' AS measure, department_name, m, active_headcount::DOUBLE AS v FROM hm
        UNION ALL SELECT 'new_hires', department_name, m, new_hires FROM hm
        UNION ALL SELECT 'terminations', department_name, m, terminations FROM hm
        UNION ALL SELECT 'avg_tenure_years', department_name, m, avg_tenure_years FROM hm
        UNION ALL SELECT 'avg_tenure_days', department_name, m, avg_tenure_days FROM hm
        UNION ALL SELECT 'net_headcount_change', department_name, m, coalesce(new_hires, 0) - coalesce(terminations, 0) FROM hm
            WHERE new_hires IS NOT NULL OR terminations IS NOT NULL
        UNION ALL SELECT 'attrition_rate', department_name, m, terminations / active_headcount FROM hm
        UNION ALL SELECT 'total_payroll_cost', department_name, m, cost FROM pm
        UNION ALL SELECT 'total_net_pay', department_name, m, net FROM pm
        UNION ALL SELECT 'total_overtime_pay', department_name, m, overtime FROM pm
        UNION ALL SELECT 'total_deductions', department_name, m, deductions FROM pm
        UNION ALL SELECT 'avg_payroll_per_employee', department_name, m, cost / paid FROM pm
        UNION ALL SELECT 'overtime_share', department_name, m, overtime / nullif(cost, 0) FROM pm
        UNION ALL SELECT 'rolling_avg_headcount', department_name, a, v FROM heads
        UNION ALL SELECT 'rolling_terminations', department_name, a, v FROM leavers
        UNION ALL SELECT 'ytd_terminations', department_name, a, ytd FROM leavers
        UNION ALL SELECT 'rolling_attrition_rate', l.department_name, l.a, l.v / h.v FROM leavers l JOIN heads h USING (department_name, a)
    ) x WHERE v IS NOT NULL AND m BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'
),
keys AS (
    SELECT measure, department_name, m FROM vals
    UNION SELECT measure, department_name, last_day((m + INTERVAL 1 DAY)::DATE) FROM vals
    UNION SELECT measure, department_name, last_day((date_trunc('month', m) + INTERVAL 1 YEAR)::DATE) FROM vals
)
SELECT k.measure, k.department_name, k.m AS month_end, c.v AS current_value, p.v AS prior_month,
       CASE WHEN c.v IS NOT NULL OR p.v IS NOT NULL THEN coalesce(c.v, 0) - coalesce(p.v, 0) END AS mom_change,
       CASE WHEN p.v <> 0 THEN (coalesce(c.v, 0) - p.v) / p.v END AS mom_change_pct,
       y.v AS prior_year,
       CASE WHEN c.v IS NOT NULL OR y.v IS NOT NULL THEN coalesce(c.v, 0) - coalesce(y.v, 0) END AS yoy_change,
       CASE WHEN y.v <> 0 THEN (coalesce(c.v, 0) - y.v) / y.v END AS yoy_change_pct
FROM keys k
LEFT JOIN vals c ON c.measure = k.measure AND c.department_name = k.department_name AND c.m = k.m
LEFT JOIN vals p ON p.measure = k.measure AND p.department_name = k.department_name AND p.m = (date_trunc('month', k.m) - INTERVAL 1 DAY)::DATE
LEFT JOIN vals y ON y.measure = k.measure AND y.department_name = k.department_name AND y.m = last_day((date_trunc('month', k.m) - INTERVAL 1 YEAR)::DATE)
WHERE k.m <= DATE '2030-12-31'
