WITH s AS (
    SELECT f.*, e.age_band FROM fact_headcount_snapshot f JOIN dim_employee_enrichment e USING (employee_sk)),
bands AS (SELECT DISTINCT age_band FROM s),
t AS (SELECT age_band, count(DISTINCT employee_sk) AS terminations FROM s WHERE is_termination GROUP BY age_band),
a AS (
    SELECT age_band, avg(c::DOUBLE) AS avg_active_headcount FROM (
        SELECT age_band, date_sk, count(DISTINCT employee_sk) AS c FROM s WHERE is_active GROUP BY ALL) x
    GROUP BY age_band)
SELECT b.age_band, t.terminations, a.avg_active_headcount,
       CASE WHEN a.avg_active_headcount IS NULL OR a.avg_active_headcount = 0 THEN NULL
            ELSE t.terminations::DOUBLE / a.avg_active_headcount END AS attrition_rate
FROM bands b
LEFT JOIN t ON t.age_band IS NOT DISTINCT FROM b.age_band
LEFT JOIN a ON a.age_band IS NOT DISTINCT FROM b.age_band
