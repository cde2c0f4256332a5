SELECT store, store_type, count(*) AS n_rows, sqrt(avg(error * error)) AS rmspe
FROM baseline LEFT JOIN stores USING (store)
GROUP BY ALL
