SELECT e.eligible_months, s.snapshot_rows, s.snapshot_rows - e.eligible_months AS difference
FROM (SELECT coalesce(sum((SELECT count(*) FROM month_ends me WHERE me.snapshot_date >= m.hire_date)), 0)::BIGINT
             AS eligible_months
      FROM master m WHERE m.hire_date IS NOT NULL) e,
     (SELECT count(*) AS snapshot_rows FROM fact_headcount_snapshot) s
