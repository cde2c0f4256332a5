WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM trading
)
SELECT sale_date, count(row_id) AS n_rows, count(DISTINCT store) AS n_stores,
       count(row_id) > 0 AS has_data, bool_and(count(row_id) > 0) OVER () AS calendar_complete
FROM calendar LEFT JOIN trading USING (sale_date)
GROUP BY sale_date
