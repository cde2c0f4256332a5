WITH predicted AS (
    SELECT *, CASE WHEN is_open = 0 THEN 0 ELSE coalesce(
                  avg(sales) FILTER (is_trading) OVER (PARTITION BY sale_year, day_of_week), 0)
              END AS prediction
    FROM days
    WHERE store = (SELECT store FROM store_days GROUP BY store ORDER BY count(*) DESC, store LIMIT 1)
)
SELECT sale_date, store, (sale_date - min(sale_date) OVER ())::INT AS day_index,
       count(*) AS n_rows, avg(sales) AS mean_sales, avg(prediction) AS mean_prediction,
       sqrt(avg(pow((prediction - sales + 0.1) / (sales + 0.1), 2))) AS rmspe
FROM predicted
WHERE sales >= 0
GROUP BY sale_date, store
