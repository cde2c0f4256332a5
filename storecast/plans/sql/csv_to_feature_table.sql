WITH listed AS (
    SELECT * FROM store_lines WHERE accepted
    QUALIFY line_id = max(line_id) OVER (PARTITION BY delivery_id, store)
),
filled AS (
    SELECT delivery_id, store, promo2,
           ascii(store_type) - ascii('a') AS type_code,
           ascii(assortment) - ascii('a') AS assortment_code,
           coalesce(competition_distance,
                    median(competition_distance) OVER (PARTITION BY delivery_id)) AS distance
    FROM listed
)
SELECT line_id, delivery_id, sale_date, store, day_of_week, promo,
       coalesce(list_position(['a', 'b', 'c'], state_holiday) - 1, 3) AS holiday_code,
       school_holiday, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
       day(sale_date)::INT AS sale_day, week(sale_date)::INT AS iso_week,
       type_code, assortment_code, distance AS competition_distance, promo2,
       avg(ln(sales)) OVER store_month AS avg_log_sales,
       avg(customers) OVER store_month AS avg_customers, ln(sales) AS log_sales
FROM history_lines JOIN filled USING (delivery_id, store)
WHERE sales > 0 AND is_open IS DISTINCT FROM 0
WINDOW store_month AS (PARTITION BY delivery_id, store, year(sale_date), month(sale_date))
