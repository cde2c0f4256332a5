WITH stepped AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store ORDER BY sale_date, row_id) AS step
    FROM trading
),
runs AS (
    SELECT *, count(*) FILTER (step > 21) OVER (PARTITION BY store ORDER BY sale_date, row_id) AS run
    FROM stepped
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY store, run ORDER BY sale_date, row_id) - 1 AS place
    FROM runs
)
SELECT store, row_number() OVER (PARTITION BY store ORDER BY run, place // 50) - 1 AS batch_no,
       run::INT AS run_no, arg_min(row_id, place) AS first_row_id,
       arg_max(row_id, place) AS last_row_id, min(sale_date) AS first_date,
       max(sale_date) AS last_date, avg(ln(sales)) AS mean_label
FROM placed
GROUP BY store, run, place // 50
HAVING count(*) = 50
