WITH people AS (SELECT DISTINCT ON (employee_id) * FROM accepted ORDER BY employee_id, load_date DESC),
recorded AS (SELECT DISTINCT rtrim(employee_id, ' ') AS employee_id, work_date FROM attendance_records),
days AS (
    SELECT e.employee_id, d.full_date, r.work_date IS NOT NULL AS has_record
    FROM people e
    JOIN dim_date d ON d.full_date >= e.hire_date AND (e.termination_date IS NULL OR d.full_date <= e.termination_date)
    LEFT JOIN recorded r ON r.employee_id = e.employee_id AND r.work_date = d.full_date
    WHERE d.full_date BETWEEN (SELECT min(work_date) FROM recorded) AND (SELECT max(work_date) FROM recorded) AND NOT d.is_weekend
      AND NOT coalesce(rtrim(e.country, ' ') = 'United States' AND d.is_holiday_us, false)
      AND NOT coalesce(rtrim(e.country, ' ') = 'United Kingdom' AND d.is_holiday_uk, false)
)
SELECT employee_id, last_day(full_date) AS month_end, count(*) AS expected_days, count(*) FILTER (WHERE has_record) AS recorded_days,
       count(*) FILTER (WHERE NOT has_record) AS missing_days, min(full_date) FILTER (WHERE NOT has_record) AS first_missing
FROM days GROUP BY 1, 2
