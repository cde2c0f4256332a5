SELECT store,
       (row_number() OVER (PARTITION BY store ORDER BY sale_date DESC, row_id DESC))::INT
           AS recency_rank,
       row_id, sale_date, sales, customers
FROM trading
QUALIFY recency_rank <= 50
