SELECT floor(tenure_days / 365)::INTEGER AS tenure_bin, count(*) AS rows
FROM fact_headcount_snapshot WHERE date_sk = 20241231 AND is_active GROUP BY 1
