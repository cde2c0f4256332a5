WITH families(model, model_order) AS (
    VALUES ('svr', 1), ('naive_weekday', 2), ('boosted_trees', 3), ('linear', 4), ('network', 5)
),
wanted AS (
    SELECT * FROM (SELECT run_id FROM boards UNION SELECT run_id FROM trials), families
),
logged AS (SELECT run_id, model, count(*) AS n FROM trials GROUP BY ALL)
SELECT run_id, model, model_order,
       model_order = min(model_order) OVER (PARTITION BY run_id) AS is_next,
       coalesce(n, 0) AS n_logged_trials
FROM wanted LEFT JOIN logged USING (run_id, model) ANTI JOIN entries USING (run_id, model)
