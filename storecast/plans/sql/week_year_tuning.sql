WITH folded AS (SELECT *, ntile(6) OVER (ORDER BY sale_date, row_id) AS own_fold FROM trading),
predicted AS (
    SELECT *, coalesce(avg(known) OVER (PARTITION BY iso_year, fold, store, week_year, iso_week),
                       avg(known) OVER (PARTITION BY iso_year, fold, store, iso_week),
                       avg(known) OVER (PARTITION BY iso_year, fold, store),
                       avg(known) OVER (PARTITION BY iso_year, fold)) AS prediction
    FROM (SELECT *, CASE WHEN own_fold <> fold THEN sales END AS known,
                 CASE WHEN iso_year THEN isoyear(sale_date) ELSE sale_year END AS week_year
          FROM folded, range(1, 7) AS folds(fold), (VALUES (false), (true)) AS settings(iso_year))
    QUALIFY own_fold = fold
),
scored AS (
    SELECT iso_year, sqrt(avg(pow((prediction - sales + 0.1) / (sales + 0.1), 2))) AS rmspe
    FROM predicted
    GROUP BY iso_year, fold
)
SELECT iso_year, avg(rmspe) AS mean_rmspe, stddev_pop(rmspe) AS std_rmspe FROM scored GROUP BY ALL
