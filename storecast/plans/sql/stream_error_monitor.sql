SELECT sale_date, coalesce(stores.store_type, 'unknown') AS store_type, count(*) AS n_rows,
       avg(sales) AS mean_sales, avg(by_weekday) AS mean_prediction,
       sqrt(avg(pow((by_weekday - sales + 0.1) / (sales + 0.1), 2))) AS rmspe
FROM held_out LEFT JOIN stores USING (store)
GROUP BY ALL
