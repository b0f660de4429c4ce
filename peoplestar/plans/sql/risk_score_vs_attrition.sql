WITH base AS (
    SELECT employee_id, attrition_risk_score AS s FROM accepted
    WHERE load_date = DATE '2024-06-30' AND status = 'Active')
SELECT CASE WHEN b.s IS NULL THEN NULL WHEN b.s < 0 OR b.s > 100 THEN -1
            WHEN b.s = 100 THEN 90 ELSE (b.s // 10) * 10 END::INTEGER AS score_band,
       count(*) AS employees,
       count(*) FILTER (WHERE m.termination_date > DATE '2024-06-30') AS leavers,
       (count(*) FILTER (WHERE m.termination_date > DATE '2024-06-30'))::DOUBLE / count(*)::DOUBLE AS leaver_share
FROM base b LEFT JOIN master m ON m.employee_id = b.employee_id
GROUP BY 1
