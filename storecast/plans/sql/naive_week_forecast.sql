SELECT row_id, store, sale_date, raw_prediction, if(is_open = 0, 0, raw_prediction) AS prediction,
       is_open IS NOT DISTINCT FROM 0 AND raw_prediction <> 0 AS masked
FROM (SELECT *, coalesce(avg(sales) FILTER (is_trading) OVER season, 0) AS raw_prediction
      FROM days
      WINDOW season AS (PARTITION BY store, sale_year, iso_week))
