SELECT sale_date, weekday_no, count(*) AS n_rows, avg(prediction) AS mean_prediction,
       stddev_pop(prediction) AS std_prediction, mean_prediction - std_prediction AS lower_band,
       mean_prediction + std_prediction AS upper_band,
       avg(avg(prediction)) OVER (PARTITION BY weekday_no) AS weekday_mean
FROM baseline
GROUP BY sale_date, weekday_no
