SELECT count(*) AS n_raw_rows,
       count(*) FILTER (is_open = 0) AS n_closed_rows,
       count(*) FILTER (is_open IS DISTINCT FROM 0 AND NOT is_trading) AS n_unsold_rows,
       count(*) FILTER (is_trading) AS n_trading_rows,
       (SELECT count(*) FROM stores) AS n_listed_stores,
       count(DISTINCT store) FILTER (is_trading) AS n_trading_stores,
       count(DISTINCT store) FILTER (is_trading AND store_type IS NULL) AS n_unlisted_stores,
       count(DISTINCT sale_date) FILTER (is_trading) AS n_trading_dates,
       min(sale_date) FILTER (is_trading) AS first_date,
       max(sale_date) FILTER (is_trading) AS last_date,
       (SELECT count(*) FROM future_days) AS n_future_rows
FROM days LEFT JOIN stores USING (store)
