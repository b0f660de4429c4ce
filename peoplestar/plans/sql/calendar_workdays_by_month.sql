SELECT year, month, count(*) AS days,
       count(*) FILTER (WHERE is_weekend) AS weekend_days,
       count(*) FILTER (WHERE is_holiday_us) AS us_holidays,
       count(*) FILTER (WHERE is_holiday_uk) AS uk_holidays,
       count(*) FILTER (WHERE NOT is_weekend AND NOT is_holiday_us) AS working_days_us,
       count(*) FILTER (WHERE NOT is_weekend AND NOT is_holiday_uk) AS working_days_uk
FROM dim_date GROUP BY year, month
