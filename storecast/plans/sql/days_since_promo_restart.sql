WITH restarts AS (
    SELECT DISTINCT store,
           list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct',
                          'nov', 'dec'], lower(trim(piece, ' ')[:3])) AS restart_month
    FROM (SELECT store, unnest(string_split(promo_interval, ',')) AS piece
          FROM stores WHERE promo2 = 1)
)
SELECT row_id, store, sale_date,
       max(make_date(sale_year - (restart_month > sale_month)::INT, restart_month, 1))
           AS restarted_on,
       coalesce(sale_date - restarted_on, -1)::INT AS since_days
FROM days LEFT JOIN restarts USING (store)
GROUP BY row_id, store, sale_date
