SELECT forecast_id, store, sale_date,
       coalesce(avg(sales) OVER (PARTITION BY store, sale_year, day_of_week),
                avg(sales) OVER (PARTITION BY store, day_of_week),
                avg(sales) OVER own, avg(sales) OVER ()) AS weekday_mean,
       coalesce(avg(sales) OVER (PARTITION BY store, sale_year, iso_week),
                avg(sales) OVER (PARTITION BY store, iso_week),
                avg(sales) OVER own, avg(sales) OVER ()) AS week_mean,
       coalesce(avg(sales) OVER this_month, avg(sales) OVER any_year,
                avg(sales) OVER own, avg(sales) OVER ()) AS month_mean,
       coalesce(avg(ln(sales)) OVER this_month, avg(ln(sales)) OVER any_year,
                avg(ln(sales)) OVER own, avg(ln(sales)) OVER ()) AS avg_log_sales,
       coalesce(avg(customers) OVER this_month, avg(customers) OVER any_year,
                avg(customers) OVER own, avg(customers) OVER ()) AS avg_customers
FROM asked
WINDOW this_month AS (PARTITION BY store, sale_year, sale_month),
       any_year AS (PARTITION BY store, sale_month),
       own AS (PARTITION BY store)
QUALIFY forecast_id IS NOT NULL
