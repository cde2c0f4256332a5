SELECT row_id,
       [(type_code = it)::INT FOR it IN range(4)] AS type_hot,
       [(assortment_code = it)::INT FOR it IN range(3)] AS assortment_hot,
       competition_distance, promo2,
       [(day_of_week = it)::INT FOR it IN range(1, 8)] AS weekday_hot, promo,
       [(holiday_code = it)::INT FOR it IN range(4)] AS holiday_hot, school_holiday,
       ln(avg(sales) OVER (PARTITION BY store, sale_year, day_of_week)) AS log_weekday_mean,
       ln(avg(sales) OVER (PARTITION BY store, sale_year, iso_week)) AS log_week_mean,
       sale_year, sale_month, sale_day, iso_week,
       ln(avg(sales) OVER (PARTITION BY store, sale_year, sale_month)) AS log_month_mean
FROM trading JOIN usable_stores USING (store)
