SELECT row_id, sale_date, store, day_of_week, promo, holiday_code, school_holiday, sale_year,
       sale_month, sale_day, iso_week, type_code, assortment_code, competition_distance, promo2,
       avg(ln(sales)) OVER store_month AS avg_log_sales,
       avg(customers) OVER store_month AS avg_customers, ln(sales) AS log_sales
FROM trading JOIN usable_stores USING (store)
WINDOW store_month AS (PARTITION BY store, sale_year, sale_month)
