SELECT sale_date, count(*) AS n_rows, count(*) FILTER (late) AS n_late, avg(sales) AS mean_sales,
       stddev_pop(sales) AS std_sales
FROM trading
GROUP BY sale_date
