WITH members AS (
    SELECT store,
           date_trunc('week', make_date(promo2_since_year, 1, 4))::DATE
               + 7 * (promo2_since_week - 1) AS joined_on
    FROM stores
    WHERE promo2 = 1 AND promo2_since_week BETWEEN 1 AND 53 AND promo2_since_year BETWEEN 1 AND 9998
)
SELECT row_id, store, sale_date, joined_on,
       (CASE WHEN sale_date >= joined_on THEN sale_date - joined_on ELSE -1 END)::INT AS since_days
FROM store_days LEFT JOIN members USING (store)
