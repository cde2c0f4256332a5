WITH measured AS (
    SELECT store, count(*) AS n_rows, sqrt(avg(pow((p - y) / y, 2))) AS plain,
           sqrt(avg(pow((p - y + 0.1) / (y + 0.1), 2))) AS tenth,
           sqrt(avg(pow((p - y + 1) / (y + 1), 2))) AS one,
           abs(avg((p - y + 0.1) / (y + 0.1))) AS abs_mean_error,
           abs(avg((p - y + 0.1) / (y - 1 + 0.1))) AS unlogged_error
    FROM (SELECT store, sales AS y,
                 exp(avg(ln(sales)) OVER (PARTITION BY store, sale_year, sale_month)) AS p
          FROM trading)
    GROUP BY store
)
SELECT store, n_rows, if(plain < 1e-9, 0, plain) AS rmspe_plain,
       if(tenth < 1e-9, 0, tenth) AS rmspe_tenth, if(one < 1e-9, 0, one) AS rmspe_one,
       abs_mean_error, unlogged_error
FROM measured
