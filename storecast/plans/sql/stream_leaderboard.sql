WITH winners AS (
    SELECT model, run_id, trial_no, params, score FROM trials WHERE usable IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model ORDER BY score, finished_at DESC, run_id DESC, trial_no DESC) = 1
)
SELECT * FROM (SELECT model, count(*) AS n_trials FROM trials GROUP BY model)
LEFT JOIN winners USING (model)
