SELECT * FROM fact_attendance_daily
