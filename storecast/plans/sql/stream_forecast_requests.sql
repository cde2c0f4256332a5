SELECT forecast_id, store, sale_date,
       if(is_open = 0, 0, coalesce(avg(sales) OVER (PARTITION BY store, sale_year, iso_week),
                                   avg(sales) OVER (PARTITION BY store, iso_week),
                                   avg(sales) OVER (PARTITION BY store),
                                   avg(sales) OVER ())) AS prediction
FROM asked
QUALIFY forecast_id IS NOT NULL
