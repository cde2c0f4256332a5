SELECT store, store_pos,
       CASE WHEN store_pos < 3 * n // 5 THEN 'train'
            WHEN store_pos < 3 * n // 5 + n // 5 THEN 'validation'
            ELSE 'test' END AS side,
       (SELECT count(*) FROM trading WHERE trading.store = placed.store) AS n_rows
FROM (SELECT store, row_number() OVER (ORDER BY store) - 1 AS store_pos, count(*) OVER () AS n
      FROM stores) AS placed
