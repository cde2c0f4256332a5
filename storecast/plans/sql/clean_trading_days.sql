SELECT row_id, store, sale_date, sales, customers, sale_year, sale_month, sale_day, iso_week,
       (sale_date - min(sale_date) OVER ())::INT AS day_index
FROM trading
