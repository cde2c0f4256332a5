SELECT run_id, model, 'saved' AS origin, NULL::INT AS trial_no, score FROM entries
UNION ALL
SELECT run_id, model, 'fresh',
       first(trial_no ORDER BY usable, trial_no DESC) FILTER (usable IS NOT NULL), min(usable)
FROM trials ANTI JOIN entries USING (run_id, model)
GROUP BY run_id, model
