SELECT count(*) AS total_days,
       count(*) FILTER (WHERE is_holiday) AS holidays,
       count(*) FILTER (WHERE is_holiday_us) AS us_holidays,
       count(*) FILTER (WHERE is_holiday_uk) AS uk_holidays
FROM dim_date
