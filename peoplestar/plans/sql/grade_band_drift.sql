SELECT g.job_grade_id, g.salary_band_min AS band_min, g.salary_band_max AS band_max,
       min(m.base_salary_usd) AS latest_min, max(m.base_salary_usd) AS latest_max,
       count(*) FILTER (WHERE m.base_salary_usd < g.salary_band_min OR m.base_salary_usd > g.salary_band_max)
           AS outside_band
FROM dim_job_grade g LEFT JOIN master m ON rtrim(m.job_grade, ' ') = g.job_grade_id
GROUP BY g.job_grade_id, g.salary_band_min, g.salary_band_max
