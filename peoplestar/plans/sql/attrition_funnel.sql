SELECT attrition_category, min(attrition_category_sort) AS attrition_category_sort,
       count(DISTINCT employee_sk) AS attrition_count
FROM dim_employee_enrichment WHERE attrition_category IS NOT NULL
GROUP BY attrition_category ORDER BY attrition_category_sort
