SELECT store, sale_year, sale_month, concat_ws('-', sale_year, sale_month, store) AS period_key,
       count(*) AS n_rows, avg(sales) AS avg_sales, avg(ln(sales)) AS avg_log_sales,
       avg(customers) AS avg_customers
FROM trading
GROUP BY ALL
