SELECT store, count(store_type) > 0 AS listed, min(sale_date) AS first_date,
       max(sale_date) AS last_date, count(row_id) AS n_rows, count(DISTINCT sale_date) AS n_dates,
       last_date - first_date + 1 - n_dates AS missing_days
FROM trading FULL JOIN stores USING (store)
GROUP BY store
