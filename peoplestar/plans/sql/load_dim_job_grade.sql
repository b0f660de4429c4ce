SELECT job_grade_sk, job_grade_id, grade_name, grade_level::INTEGER AS grade_level, salary_band_min, salary_band_max FROM dim_job_grade
