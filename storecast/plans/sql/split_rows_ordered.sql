SELECT row_id, store, sale_date, row_pos,
       CASE WHEN row_pos < 3 * n // 5 THEN 'train'
            WHEN row_pos < 3 * n // 5 + n // 5 THEN 'validation'
            ELSE 'test' END AS side
FROM (SELECT *, row_number() OVER (ORDER BY sale_date, row_id) - 1 AS row_pos, count(*) OVER () AS n
      FROM trading)
