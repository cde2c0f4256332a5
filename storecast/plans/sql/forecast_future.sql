SELECT forecast_id, store, sale_date,
       CASE WHEN this_year IS NOT NULL THEN 'year_weekday'
            WHEN any_year IS NOT NULL THEN 'weekday'
            WHEN own IS NOT NULL THEN 'store'
            ELSE 'overall' END AS basis,
       if(is_open = 0, 0, coalesce(this_year, any_year, own, overall)) AS prediction
FROM (SELECT *, avg(sales) OVER (PARTITION BY store, sale_year, day_of_week) AS this_year,
             avg(sales) OVER (PARTITION BY store, day_of_week) AS any_year,
             avg(sales) OVER (PARTITION BY store) AS own, avg(sales) OVER () AS overall
      FROM asked)
WHERE forecast_id IS NOT NULL
