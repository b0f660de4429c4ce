WITH days AS (
    SELECT date_sk, CAST(date_trunc('week', full_date) AS DATE) AS week_start, week_number,
           is_holiday_us, is_holiday_uk
    FROM dim_date),
agg AS (
    SELECT d.department_name, w.week_start, w.week_number,
           count(*) AS attendance_rows,
           count(*) FILTER (WHERE f.is_absent) AS absent_rows,
           sum(f.hours_worked)::DECIMAL(15, 2) AS hours_worked
    FROM fact_attendance_daily f JOIN days w USING (date_sk) JOIN dim_department d USING (department_sk)
    GROUP BY ALL),
weeks AS (
    SELECT week_start, count(*) FILTER (WHERE is_holiday_us) AS us_holiday_days,
           count(*) FILTER (WHERE is_holiday_uk) AS uk_holiday_days
    FROM days GROUP BY week_start)
SELECT a.department_name, a.week_start, a.week_number AS iso_week, a.attendance_rows, a.absent_rows,
       a.hours_worked, a.absent_rows::DOUBLE / a.attendance_rows::DOUBLE AS absence_rate,
       w.us_holiday_days, w.uk_holiday_days
FROM agg a LEFT JOIN weeks w USING (week_start)
