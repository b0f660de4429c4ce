WITH cycles AS (SELECT DISTINCT load_date AS c FROM employee_extracts),
depts AS (SELECT rtrim(department, ' ') AS id, min(load_date) AS first_load FROM accepted GROUP BY 1),
known AS (
    SELECT c.c, v.employee_id, CASE WHEN v.vn = 1 THEN DATE '1900-01-01' ELSE v.l END AS s,
           CASE WHEN v.next_l <= c.c THEN v.next_l ELSE DATE '9999-12-31' END AS e
    FROM cycles c JOIN versions v ON v.l <= c.c
),
pay AS (
    SELECT coalesce((SELECT max(c) FROM cycles WHERE c <= p.load_date), (SELECT min(c) FROM cycles)) AS c,
           rtrim(p.employee_id, ' ') AS k, p.pay_date AS d, rtrim(p.department, ' ') AS dept, rtrim(p.job_grade, ' ') AS grade
    FROM payroll_records p
),
att AS (
    SELECT coalesce((SELECT max(c) FROM cycles WHERE c <= a.load_date), (SELECT min(c) FROM cycles)) AS c,
           rtrim(a.employee_id, ' ') AS k, a.work_date AS d, rtrim(a.department, ' ') AS dept
    FROM attendance_records a
),
pay_n AS (
    SELECT p.c, CASE WHEN g.id IS NULL OR t.id IS NULL THEN 0
                     ELSE (SELECT count(*) FROM known h WHERE h.c = p.c AND h.employee_id = p.k AND p.d BETWEEN h.s AND h.e) END AS n
    FROM pay p LEFT JOIN depts t ON t.id = p.dept AND t.first_load <= p.c
    LEFT JOIN grade_first g ON g.id = p.grade AND g.first_load <= p.c
),
att_n AS (
    SELECT p.c, CASE WHEN t.id IS NULL THEN 0
                     ELSE (SELECT count(*) FROM known h WHERE h.c = p.c AND h.employee_id = p.k AND p.d BETWEEN h.s AND h.e) END AS n
    FROM att p LEFT JOIN depts t ON t.id = p.dept AND t.first_load <= p.c
),
latest AS (SELECT c.c, max(a.load_date) AS l FROM cycles c LEFT JOIN accepted a ON a.load_date <= c.c GROUP BY 1),
snap AS (
    SELECT x.c, count(h.c) AS n
    FROM latest x LEFT JOIN (accepted m JOIN month_ends me ON m.hire_date <= me.snapshot_date) ON m.load_date = x.l
    LEFT JOIN known h ON h.c = x.c AND h.employee_id = m.employee_id AND me.snapshot_date BETWEEN h.s AND h.e
    GROUP BY 1
),
facts AS (
    SELECT c.c, 'fact_payroll_monthly' AS t, count(n) AS s, count(*) FILTER (WHERE n = 0) AS u, coalesce(sum(n), 0) AS n
    FROM cycles c LEFT JOIN pay_n p ON p.c = c.c GROUP BY 1
    UNION ALL
    SELECT c.c, 'fact_attendance_daily', count(n), count(*) FILTER (WHERE n = 0), coalesce(sum(n), 0)
    FROM cycles c LEFT JOIN att_n p ON p.c = c.c GROUP BY 1
)
SELECT c.c AS cycle_date, 'dim_department' AS table_name, NULL::BIGINT AS source_rows, NULL::BIGINT AS unmatched_rows,
       (SELECT count(*) FROM depts WHERE first_load <= c.c) AS row_count FROM cycles c
UNION ALL SELECT c, 'dim_job_grade', NULL, NULL, (SELECT count(*) FROM grade_first WHERE first_load <= c) FROM cycles
UNION ALL SELECT c.c, 'dim_employee', NULL, NULL, (SELECT count(*) FROM known k WHERE k.c = c.c) FROM cycles c
UNION ALL SELECT c, t, s, u, sum(n) OVER (PARTITION BY t ORDER BY c)::BIGINT FROM facts
UNION ALL SELECT c, 'fact_headcount_snapshot', NULL, NULL, n FROM snap
-- Versions, departments and grades that a cycle can't know yet are left out of it.
