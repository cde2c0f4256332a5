WITH counted AS (
    SELECT run_id, model, count(*) AS n_trials, count(*) - count(usable) AS n_failed
    FROM trials
    GROUP BY ALL
),
winners AS (
    SELECT run_id, model, trial_no, params, score FROM trials WHERE usable IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY score, trial_no DESC) = 1
)
SELECT * FROM counted LEFT JOIN winners USING (run_id, model)
