WITH predicted AS (
    SELECT *, coalesce(avg(known) OVER (PARTITION BY split_name, store, sale_year, day_of_week),
                       avg(known) OVER (PARTITION BY split_name, store, day_of_week),
                       avg(known) OVER (PARTITION BY split_name, store),
                       avg(known) OVER (PARTITION BY split_name)) AS prediction
    FROM (SELECT *, CASE WHEN side = 'train' THEN sales END AS known
          FROM batched JOIN picks USING (store, batch_no))
),
batches AS (
    SELECT split_name, side, avg(pow((prediction - sales + 0.1) / (sales + 0.1), 2)) AS square
    FROM predicted
    GROUP BY split_name, side, store, batch_no
)
SELECT split_name, count(*) FILTER (side = 'train') AS n_train_batches,
       count(*) FILTER (side = 'test') AS n_test_batches,
       avg(sqrt(square)) FILTER (side = 'test') AS mean_score,
       sqrt(avg(square) FILTER (side = 'test')) AS pooled_score
FROM accepted_splits LEFT JOIN batches USING (split_name)
GROUP BY split_name
