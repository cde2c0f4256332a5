WITH folded AS (SELECT *, ntile(6) OVER (ORDER BY sale_date, row_id) AS own_fold FROM trading),
predicted AS (
    SELECT *, coalesce(avg(known) OVER (PARTITION BY fold, store, sale_year, day_of_week),
                       avg(known) OVER (PARTITION BY fold, store, day_of_week),
                       avg(known) OVER (PARTITION BY fold, store),
                       avg(known) OVER (PARTITION BY fold)) AS prediction
    FROM (SELECT *, CASE WHEN own_fold <> fold THEN sales END AS known
          FROM folded, range(1, 7) AS folds(fold))
    QUALIFY own_fold = fold
),
scored AS (
    SELECT fold::INT AS fold_no, count(*) AS n_test, min(sale_date) AS first_date,
           max(sale_date) AS last_date,
           sqrt(avg(pow((prediction - sales + 0.1) / (sales + 0.1), 2))) AS rmspe
    FROM predicted
    GROUP BY fold
)
SELECT *, avg(rmspe) OVER () AS mean_rmspe FROM scored
