-- Star tables as common table expressions over the raw extract tables
-- (employee_extracts, payroll_records, attendance_records, holiday_list).
ext_rows AS (
    SELECT e.*,
           rtrim(e.employee_id, ' ') AS k,
           row(rtrim(e.employee_id, ' '), rtrim(e.first_name, ' '), rtrim(e.last_name, ' '),
               rtrim(e.full_name, ' '), rtrim(e.email, ' '), rtrim(e.phone, ' '), rtrim(e.gender, ' '),
               rtrim(e.ethnicity, ' '), e.date_of_birth, e.hire_date, e.termination_date,
               rtrim(e.exit_reason, ' '), rtrim(e.status, ' '), rtrim(e.employment_type, ' '),
               rtrim(e.department, ' '), rtrim(e.job_grade, ' '), rtrim(e.job_title, ' '),
               rtrim(e.region, ' '), rtrim(e.country, ' '), rtrim(e.cost_center, ' '),
               rtrim(e.manager_id, ' '), e.base_salary_usd, e.bonus_amount_usd, e.bonus_pct,
               e.total_comp_usd, e.years_of_service, e.attrition_risk_score,
               rtrim(e.source_system, ' '), e.load_date) AS norm
    FROM employee_extracts e
),
key_groups AS (
    SELECT load_date, k, count(DISTINCT norm) AS n_norm FROM ext_rows GROUP BY load_date, k
),
row_reasons AS (
    SELECT load_date, k, reason FROM (
        SELECT load_date, k, unnest([
            CASE WHEN k IS NULL OR k = '' THEN 'missing_id' END,
            CASE WHEN department IS NULL THEN 'missing_department' END,
            CASE WHEN length(rtrim(department, ' ')) > 20 THEN 'department_too_long' END,
            CASE WHEN job_grade IS NULL THEN 'missing_grade' END]) AS reason
        FROM ext_rows) r
    WHERE reason IS NOT NULL
    UNION ALL
    SELECT load_date, k, 'duplicate_id' FROM key_groups WHERE n_norm > 1
),
rejected AS (
    SELECT DISTINCT load_date, k AS employee_id, reason FROM row_reasons
),
accepted AS (
    SELECT DISTINCT ON (e.load_date, e.k)
           e.* EXCLUDE (employee_id, k, norm), e.k AS employee_id
    FROM ext_rows e
    WHERE NOT EXISTS (
        SELECT 1 FROM rejected r
        WHERE r.load_date = e.load_date AND r.employee_id IS NOT DISTINCT FROM e.k)
    ORDER BY e.load_date, e.k
),
master AS (
    SELECT * FROM accepted WHERE load_date = (SELECT max(load_date) FROM accepted)
),
dim_department AS (
    SELECT row_number() OVER (ORDER BY first_load, id)::BIGINT AS department_sk,
           id AS department_id, id AS department_name,
           NULL::VARCHAR AS division, NULL::VARCHAR AS cost_center
    FROM (SELECT rtrim(department, ' ') AS id, min(load_date) AS first_load
          FROM accepted GROUP BY 1) d
),
grade_first AS (
    SELECT rtrim(job_grade, ' ') AS id, min(load_date) AS first_load FROM accepted GROUP BY 1
),
dim_job_grade AS (
    SELECT row_number() OVER (ORDER BY g.first_load, g.id)::BIGINT AS job_grade_sk,
           g.id AS job_grade_id, g.id AS grade_name,
           CASE WHEN replace(g.id, 'G', '') = '' THEN 0
                WHEN regexp_full_match(replace(g.id, 'G', ''), '\s*[+-]?[0-9]+\s*')
                    THEN TRY_CAST(replace(g.id, 'G', '') AS INTEGER) END AS grade_level,
           min(a.base_salary_usd) AS salary_band_min,
           max(a.base_salary_usd) AS salary_band_max
    FROM grade_first g
    JOIN accepted a ON rtrim(a.job_grade, ' ') = g.id AND a.load_date = g.first_load
    GROUP BY g.id, g.first_load
),
staged AS (
    SELECT rtrim(employee_id, ' ') AS employee_id, first_name, last_name,
           rtrim(department, ' ') AS department_id, rtrim(job_grade, ' ') AS job_grade_id,
           rtrim(manager_id, ' ') AS manager_id, region AS location, load_date AS l,
           [coalesce(rtrim(department, ' '), ''), coalesce(rtrim(job_grade, ' '), ''),
            coalesce(rtrim(manager_id, ' '), ''), coalesce(rtrim(region, ' '), '')] AS sig
    FROM accepted
),
opened AS (
    SELECT * FROM (
        SELECT s.*, lag(sig) OVER (PARTITION BY employee_id ORDER BY l) AS prev_sig FROM staged s) x
    WHERE prev_sig IS NULL OR prev_sig <> sig
),
versions AS (
    SELECT o.*, row_number() OVER w AS vn, lead(l) OVER w AS next_l
    FROM opened o
    WINDOW w AS (PARTITION BY employee_id ORDER BY l)
),
dim_employee_history AS (
    SELECT row_number() OVER (ORDER BY l, employee_id)::BIGINT AS employee_sk,
           employee_id, first_name, last_name, department_id, job_grade_id, manager_id, location,
           CASE WHEN vn = 1 THEN DATE '1900-01-01' ELSE l END AS effective_start_date,
           coalesce(next_l, DATE '9999-12-31') AS effective_end_date,
           next_l IS NULL AS is_current
    FROM versions
),
enrichment AS (
    SELECT h.employee_sk, m.gender, m.ethnicity, m.date_of_birth, m.exit_reason,
           m.attrition_risk_score, m.base_salary_usd AS base_salary,
           CASE WHEN m.exit_reason IN ('Resignation', 'Better Opportunity', 'Relocation', 'Personal Reasons')
                    THEN 'Voluntary'
                WHEN m.exit_reason IN ('Performance', 'Redundancy', 'Mutual Agreement') THEN 'Involuntary'
                WHEN m.exit_reason IN ('Retirement', 'Contract End') THEN m.exit_reason END
               AS attrition_category,
           m.date_of_birth AS dob
    FROM dim_employee_history h LEFT JOIN master m ON m.employee_id = h.employee_id
),
enrichment_aged AS (
    SELECT e.*,
           2025 - year(dob) - CASE
               WHEN (CASE WHEN month(dob) = 2 AND day(dob) = 29 THEN make_date(2025, 2, 28)
                          ELSE make_date(2025, month(dob), day(dob)) END) > DATE '2025-06-30'
               THEN 1 ELSE 0 END AS age
    FROM enrichment e
),
dim_employee_enrichment AS (
    SELECT employee_sk, gender, ethnicity, date_of_birth, exit_reason, attrition_risk_score,
           base_salary, attrition_category,
           CASE attrition_category WHEN 'Voluntary' THEN 1 WHEN 'Involuntary' THEN 2
                WHEN 'Retirement' THEN 3 WHEN 'Contract End' THEN 4 END::INTEGER
               AS attrition_category_sort,
           CASE WHEN age IS NULL THEN NULL WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
                WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
                ELSE '65+' END AS age_band
    FROM enrichment_aged
),
dim_employee AS (
    SELECT h.*, e.* EXCLUDE (employee_sk)
    FROM dim_employee_history h JOIN dim_employee_enrichment e USING (employee_sk)
),
spine AS (
    SELECT CAST(d AS DATE) AS full_date
    FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(d)
),
hol AS (
    SELECT holiday_date,
           bool_or(coalesce(is_holiday_us, false)) AS us,
           bool_or(coalesce(is_holiday_uk, false)) AS uk,
           coalesce(list_sort(list_distinct(list(rtrim(holiday_name, ' '))
               FILTER (WHERE coalesce(is_holiday_us, false)))), []) AS us_names,
           coalesce(list_sort(list_distinct(list(rtrim(holiday_name, ' '))
               FILTER (WHERE NOT coalesce(is_holiday_us, false)))), []) AS other_names
    FROM holiday_list
    WHERE holiday_date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'
    GROUP BY holiday_date
),
hol_named AS (
    SELECT *, list_concat(us_names, list_filter(other_names, lambda x: NOT list_contains(us_names, x))) AS names
    FROM hol
),
dim_date AS (
    SELECT (year(s.full_date) * 10000 + month(s.full_date) * 100 + day(s.full_date))::INTEGER AS date_sk,
           s.full_date,
           year(s.full_date)::INTEGER AS year,
           quarter(s.full_date)::INTEGER AS quarter,
           month(s.full_date)::INTEGER AS month,
           strftime(s.full_date, '%B') AS month_name,
           strftime(s.full_date, '%A') AS day_of_week,
           dayofweek(s.full_date) IN (0, 6) AS is_weekend,
           year(s.full_date)::INTEGER AS fiscal_year,
           quarter(s.full_date)::INTEGER AS fiscal_quarter,
           weekofyear(s.full_date)::INTEGER AS week_number,
           h.holiday_date IS NOT NULL AS is_holiday,
           coalesce(h.us, false) AS is_holiday_us,
           coalesce(h.uk, false) AS is_holiday_uk,
           CASE WHEN len(h.names) > 0 THEN array_to_string(h.names, ' / ') END AS holiday_name
    FROM spine s LEFT JOIN hol_named h ON h.holiday_date = s.full_date
),
fact_payroll_monthly AS (
    SELECT h.employee_sk, d.department_sk,
           (year(p.pay_date) * 10000 + month(p.pay_date) * 100 + day(p.pay_date))::INTEGER AS date_sk,
           g.job_grade_sk,
           p.monthly_salary_usd AS base_pay, NULL::DECIMAL(12, 2) AS bonus,
           p.overtime_pay_usd AS overtime_pay, p.deductions_usd AS deductions,
           CAST(p.monthly_salary_usd + p.overtime_pay_usd AS DECIMAL(12, 2)) AS gross_pay,
           p.net_pay_usd AS net_pay
    FROM payroll_records p
    JOIN dim_employee_history h
      ON h.employee_id = rtrim(p.employee_id, ' ')
     AND p.pay_date BETWEEN h.effective_start_date AND h.effective_end_date
    JOIN dim_department d ON d.department_id = rtrim(p.department, ' ')
    JOIN dim_job_grade g ON g.job_grade_id = rtrim(p.job_grade, ' ')
),
fact_payroll_half_open AS (
    SELECT h.employee_sk, d.department_sk,
           (year(p.pay_date) * 10000 + month(p.pay_date) * 100 + day(p.pay_date))::INTEGER AS date_sk,
           g.job_grade_sk,
           p.monthly_salary_usd AS base_pay, NULL::DECIMAL(12, 2) AS bonus,
           p.overtime_pay_usd AS overtime_pay, p.deductions_usd AS deductions,
           CAST(p.monthly_salary_usd + p.overtime_pay_usd AS DECIMAL(12, 2)) AS gross_pay,
           p.net_pay_usd AS net_pay
    FROM payroll_records p
    JOIN dim_employee_history h
      ON h.employee_id = rtrim(p.employee_id, ' ')
     AND p.pay_date >= h.effective_start_date AND p.pay_date < h.effective_end_date
    JOIN dim_department d ON d.department_id = rtrim(p.department, ' ')
    JOIN dim_job_grade g ON g.job_grade_id = rtrim(p.job_grade, ' ')
),
fact_attendance_daily AS (
    SELECT h.employee_sk, d.department_sk,
           (year(a.work_date) * 10000 + month(a.work_date) * 100 + day(a.work_date))::INTEGER AS date_sk,
           a.hours_worked,
           coalesce(rtrim(a.attendance_code, ' ') = 'A', false) AS is_absent,
           false AS is_late,
           CASE WHEN rtrim(a.attendance_code, ' ') = 'L' THEN 'On Leave' END AS leave_type
    FROM attendance_records a
    JOIN dim_employee_history h
      ON h.employee_id = rtrim(a.employee_id, ' ')
     AND a.work_date BETWEEN h.effective_start_date AND h.effective_end_date
    JOIN dim_department d ON d.department_id = rtrim(a.department, ' ')
),
month_ends AS (
    SELECT last_day(make_date(2024, m::INTEGER, 1)) AS snapshot_date FROM range(1, 13) t(m)
),
fact_headcount_snapshot AS (
    SELECT h.employee_sk, d.department_sk,
           (year(me.snapshot_date) * 10000 + month(me.snapshot_date) * 100 + day(me.snapshot_date))::INTEGER
               AS date_sk,
           g.job_grade_sk,
           (m.termination_date IS NULL OR m.termination_date > me.snapshot_date) AS is_active,
           (year(m.hire_date) = year(me.snapshot_date) AND month(m.hire_date) = month(me.snapshot_date))
               AS is_new_hire,
           coalesce(year(m.termination_date) = year(me.snapshot_date)
                    AND month(m.termination_date) = month(me.snapshot_date), false) AS is_termination,
           date_diff('day', m.hire_date, me.snapshot_date)::INTEGER AS tenure_days
    FROM master m
    JOIN month_ends me ON m.hire_date <= me.snapshot_date
    JOIN dim_employee_history h
      ON h.employee_id = m.employee_id
     AND me.snapshot_date BETWEEN h.effective_start_date AND h.effective_end_date
    JOIN dim_department d ON d.department_id = rtrim(m.department, ' ')
    JOIN dim_job_grade g ON g.job_grade_id = rtrim(m.job_grade, ' ')
),
snapshot_named AS (
    SELECT f.*, d.department_name,
           make_date((f.date_sk // 10000)::INTEGER, (f.date_sk // 100 % 100)::INTEGER,
                     (f.date_sk % 100)::INTEGER) AS snapshot_date
    FROM fact_headcount_snapshot f JOIN dim_department d USING (department_sk)
),
payroll_named AS (
    SELECT f.*, d.department_name,
           (f.date_sk // 10000)::INTEGER AS pay_year, (f.date_sk // 100 % 100)::INTEGER AS pay_month
    FROM fact_payroll_monthly f JOIN dim_department d USING (department_sk)
)
