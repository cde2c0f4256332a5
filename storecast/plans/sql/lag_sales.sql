WITH daily AS (SELECT store, sale_date, avg(sales) AS sold FROM trading GROUP BY ALL),
shifted AS (
    SELECT store, sale_date + back::INT AS sale_date, back, sold FROM daily, range(1, 8) AS r(back)
)
SELECT row_id, store, sale_date, sales,
       max(sold) FILTER (back = 1) AS lag_1, max(sold) FILTER (back = 2) AS lag_2,
       max(sold) FILTER (back = 3) AS lag_3, max(sold) FILTER (back = 4) AS lag_4,
       max(sold) FILTER (back = 5) AS lag_5, max(sold) FILTER (back = 6) AS lag_6,
       max(sold) FILTER (back = 7) AS lag_7
FROM trading LEFT JOIN shifted USING (store, sale_date)
GROUP BY ALL
