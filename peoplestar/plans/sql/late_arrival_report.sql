WITH r AS (
    SELECT 'payroll' AS source, pay_date AS d, date_diff('day', pay_date, load_date) AS lag FROM payroll_records
    UNION ALL
    SELECT 'attendance', work_date, date_diff('day', work_date, load_date) FROM attendance_records)
SELECT source, year(d)::INTEGER AS year, month(d)::INTEGER AS month, count(*) AS total_rows,
       count(*) FILTER (WHERE lag > 7) AS late_rows, max(lag)::INTEGER AS max_lag_days,
       (count(*) FILTER (WHERE lag > 7))::DOUBLE / count(*)::DOUBLE AS late_share
FROM r GROUP BY ALL
