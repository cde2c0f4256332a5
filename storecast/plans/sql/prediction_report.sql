SELECT sale_date, weekday_no, (sale_date - min(sale_date) OVER ())::INT AS day_index,
       count(*) AS n_rows, avg(sales) AS mean_sales, avg(prediction) AS mean_prediction,
       sqrt(avg(error * error)) AS rmspe
FROM baseline
GROUP BY sale_date, weekday_no
