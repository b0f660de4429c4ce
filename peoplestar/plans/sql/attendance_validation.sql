WITH known AS (SELECT DISTINCT rtrim(employee_id, ' ') AS id FROM employee_extracts)
SELECT DISTINCT attendance_id, reason FROM (
    SELECT a.attendance_id, unnest([
        CASE WHEN a.attendance_code IS NULL
                  OR rtrim(a.attendance_code, ' ') NOT IN ('P', 'WFH', 'L', 'H', 'A') THEN 'bad_code' END,
        CASE WHEN a.hours_worked IS NULL OR a.hours_worked < 0 OR a.hours_worked > 24 THEN 'bad_hours' END,
        CASE WHEN dayofweek(a.work_date) IN (0, 6) THEN 'weekend' END,
        CASE WHEN a.day_of_week IS DISTINCT FROM strftime(a.work_date, '%A') THEN 'weekday_mismatch' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.id = rtrim(a.employee_id, ' '))
             THEN 'unknown_employee' END]) AS reason
    FROM attendance_records a) r
WHERE reason IS NOT NULL
