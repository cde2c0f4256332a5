SELECT sale_date, weekday_no, (sale_date - min(sale_date) OVER ())::INT AS day_index,
       count(*) AS n_rows, avg(sales) AS mean_sales, stddev_pop(sales) AS std_sales,
       mean_sales - std_sales AS lower_band, mean_sales + std_sales AS upper_band
FROM trading
GROUP BY sale_date, weekday_no
