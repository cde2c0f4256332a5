SELECT row_id, store, batch_no, dense_rank() OVER (ORDER BY store, batch_no) - 1 AS batch_id,
       batch_pos, (sale_date - (SELECT min(sale_date) FROM trading))::INT AS day_index,
       promo, customers, ln(sales) AS log_sales
FROM batched
