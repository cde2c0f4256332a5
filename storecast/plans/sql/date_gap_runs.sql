WITH islands AS (
    SELECT *, sale_date - (dense_rank() OVER (PARTITION BY store ORDER BY sale_date))::INT AS island
    FROM trading
)
SELECT store, (row_number() OVER runs - 1)::INT AS run_no,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT sale_date)::INT AS n_dates, count(*) AS n_rows,
       (island - lag(island) OVER runs)::INT AS gap_days
FROM islands
GROUP BY store, island
WINDOW runs AS (PARTITION BY store ORDER BY island)
