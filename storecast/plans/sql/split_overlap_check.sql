SELECT split_name,
       count(DISTINCT (store, batch_no)) FILTER (side = 'train') AS n_train,
       count(DISTINCT (store, batch_no)) FILTER (side = 'test') AS n_test,
       n_train + n_test - count(DISTINCT (store, batch_no)) FILTER (side IN ('train', 'test'))
           AS n_overlap,
       n_overlap = 0 AS accepted
FROM split_picks
GROUP BY split_name
