WITH levels AS (SELECT store, sale_year, sale_month, avg(ln(sales)) AS level FROM trading GROUP BY ALL)
SELECT store, batch_no, row_number() OVER (ORDER BY store, batch_no) - 1 AS batch_id,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       list(row_id ORDER BY batch_pos) AS row_ids, avg(ln(sales)) AS mean_label,
       avg(level) AS mean_level
FROM batched JOIN usable_stores USING (store) JOIN levels USING (store, sale_year, sale_month)
GROUP BY store, batch_no
