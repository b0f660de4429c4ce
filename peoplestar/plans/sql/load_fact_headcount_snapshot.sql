SELECT * FROM fact_headcount_snapshot
