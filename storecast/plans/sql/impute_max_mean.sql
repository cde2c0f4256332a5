SELECT row_id,
       coalesce(distance, (SELECT max(distance) FROM competitors)) AS distance_max,
       coalesce(distance, (SELECT avg(distance) FROM competitors)) AS distance_mean,
       coalesce(age, max(age) OVER ())::INT AS age_max,
       coalesce(age, avg(age) OVER ()) AS age_mean
FROM (SELECT *, greatest(sale_date, opened_on) - opened_on AS age
      FROM store_days LEFT JOIN competitors USING (store))
