SELECT row_id, store, sale_date, row_number() OVER series - 1 AS series_pos,
       (sale_date - min(sale_date) OVER series)::INT AS days_since_start,
       (sale_date - lag(sale_date) OVER series)::INT AS step_days, ln(sales) AS log_sales
FROM trading
WINDOW series AS (PARTITION BY store ORDER BY sale_date, row_id)
