SELECT store, count(*) AS n_test,
       sqrt(avg(pow((by_weekday - sales + 0.1) / (sales + 0.1), 2))) AS weekday_rmspe,
       sqrt(avg(pow((by_week - sales + 0.1) / (sales + 0.1), 2))) AS week_rmspe,
       if(weekday_rmspe - week_rmspe > 1e-9, 'naive_week', 'naive_weekday') AS best_model
FROM held_out
GROUP BY store
