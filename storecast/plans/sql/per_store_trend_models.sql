WITH points AS (
    SELECT store, sale_date, sale_date - min(sale_date) OVER (PARTITION BY store) AS x,
           sales - 1.0::DOUBLE AS y, 1 / pow(sales + 1, 2) AS w
    FROM trading
),
centred AS (
    SELECT *, sum(w * x) OVER own / sum(w) OVER own AS mean_x,
           sum(w * y) OVER own / sum(w) OVER own AS mean_y
    FROM points
    WINDOW own AS (PARTITION BY store)
),
sloped AS (
    SELECT *, coalesce(sum(w * (x - mean_x) * (y - mean_y)) OVER own
                       / nullif(sum(w * pow(x - mean_x, 2)) OVER own, 0), 0) AS b
    FROM centred
    WINDOW own AS (PARTITION BY store)
),
fitted AS (
    SELECT store, count(*) AS n_rows, min(sale_date) AS first_date,
           any_value(mean_y - b * mean_x) AS intercept, any_value(b) AS slope,
           sqrt(avg(w * pow(mean_y + b * (x - mean_x) - y, 2))) AS loss
    FROM sloped
    GROUP BY store
)
SELECT * REPLACE (if(abs(slope) < 1e-6, 0, slope) AS slope, if(loss < 1e-6, 0, loss) AS loss)
FROM fitted
