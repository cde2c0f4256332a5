SELECT store, sale_year, sale_month, count(*) AS n_rows, avg(ln(sales)) AS avg_log_sales,
       avg(customers) AS avg_customers
FROM trading
GROUP BY ALL
