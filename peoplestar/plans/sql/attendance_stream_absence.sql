WITH once AS (SELECT DISTINCT ON (attendance_id) * FROM attendance_records ORDER BY attendance_id)
SELECT rtrim(department, ' ') AS department, work_date,
       count(*) AS records,
       count(*) FILTER (WHERE rtrim(attendance_code, ' ') = 'A') AS absent,
       count(*) FILTER (WHERE rtrim(attendance_code, ' ') = 'L') AS on_leave,
       count(*) FILTER (WHERE rtrim(attendance_code, ' ') IN ('P', 'WFH')) AS present
FROM once GROUP BY 1, 2
