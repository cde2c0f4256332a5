WITH daily AS (SELECT store, sale_date, avg(sales) AS sold FROM trading GROUP BY ALL),
lags AS (
    SELECT store, daily.sale_date + back AS sale_date,
           max(sold) FILTER (back = 1) AS lag_1, max(sold) FILTER (back = 7) AS lag_7,
           max(sold) FILTER (back = 364) AS lag_364
    FROM daily, (VALUES (1), (7), (364)) AS steps(back)
    GROUP BY 1, 2
)
SELECT row_id, store, sale_date,
       avg(ln(sales)) OVER (PARTITION BY store, sale_year, sale_month) AS avg_log_sales,
       row_number() OVER series - 1 AS series_pos,
       (sale_date - min(sale_date) OVER series)::INT AS days_since_start,
       (sale_date - lag(sale_date) OVER series)::INT AS step_days, lag_1, lag_7, lag_364
FROM trading JOIN usable_stores USING (store) LEFT JOIN lags USING (store, sale_date)
WINDOW series AS (PARTITION BY store ORDER BY sale_date, row_id)
