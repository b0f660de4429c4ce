SELECT d.department_name, (f.date_sk // 10000)::INTEGER AS year, (f.date_sk // 100 % 100)::INTEGER AS month,
       count(*) AS attendance_rows,
       count(*) FILTER (WHERE f.is_absent) AS absent_rows,
       count(*) FILTER (WHERE f.leave_type = 'On Leave') AS leave_rows,
       sum(f.hours_worked)::DECIMAL(15, 2) AS hours_worked,
       (count(*) FILTER (WHERE f.is_absent))::DOUBLE / count(*)::DOUBLE AS absence_rate
FROM fact_attendance_daily f JOIN dim_department d USING (department_sk)
GROUP BY ALL
