WITH folds AS (
    SELECT model, fold::INT AS fold_no, last_day - 42 * fold::INT AS cutoff_date
    FROM latest, range(1, 7) AS r(fold), (VALUES ('naive_weekday'), ('naive_week')) AS m(model)
),
spread AS (
    SELECT *, CASE WHEN sale_date <= cutoff_date THEN sales END AS known,
           CASE WHEN sale_date > cutoff_date THEN sales END AS actual,
           if(model = 'naive_week', iso_week, day_of_week) AS season
    FROM folds LEFT JOIN trading ON sale_date <= cutoff_date + 42
),
predicted AS (
    SELECT *, coalesce(avg(known) OVER (PARTITION BY model, fold_no, store, sale_year, season),
                       avg(known) OVER (PARTITION BY model, fold_no, store, season),
                       avg(known) OVER (PARTITION BY model, fold_no, store),
                       avg(known) OVER (PARTITION BY model, fold_no)) AS prediction
    FROM spread
)
SELECT model, fold_no, cutoff_date, count(known) AS n_train, count(actual) AS n_test,
       sqrt(avg(pow((prediction - actual + 0.1) / (actual + 0.1), 2))) AS rmspe
FROM predicted
GROUP BY ALL
