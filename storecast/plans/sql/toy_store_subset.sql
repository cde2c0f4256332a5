SELECT row_id, store, sale_date, sales, ln(sales) AS log_sales, store_type, assortment,
       competition_distance
FROM trading
JOIN (SELECT store, store_type, assortment FROM stores ORDER BY store LIMIT 2) USING (store)
JOIN coded_stores USING (store)
