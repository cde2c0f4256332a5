SELECT row_id, store, sale_date, (dense_rank() OVER (ORDER BY sale_date) - 1)::INT AS date_no, sales
FROM trading
QUALIFY date_no % 7 = 0
