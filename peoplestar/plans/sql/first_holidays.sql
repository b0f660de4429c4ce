SELECT full_date, day_of_week, is_weekend, is_holiday_us, is_holiday_uk, holiday_name
FROM dim_date WHERE is_holiday ORDER BY full_date LIMIT 15
