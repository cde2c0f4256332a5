SELECT store, sale_date, row_id, sales, customers, is_open, promo,
       count(*) OVER (PARTITION BY store, sale_date) AS n_versions
FROM store_days
QUALIFY row_number() OVER (PARTITION BY store, sale_date ORDER BY received_at DESC, row_id DESC) = 1
