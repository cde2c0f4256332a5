WITH validations AS (
    SELECT *, isfinite(val_loss) AND val_loss = min(val_loss) FILTER (isfinite(val_loss))
                  OVER (PARTITION BY fit_id ORDER BY step_no) AS improves
    FROM (SELECT DISTINCT fit_id, step_no, val_loss FROM training_losses WHERE val_loss IS NOT NULL)
),
paired AS (
    SELECT *, NOT improves AND NOT lag(improves) OVER (PARTITION BY fit_id ORDER BY step_no) AS stops
    FROM validations
),
stopped AS (
    SELECT *, min(step_no) FILTER (stops) OVER (PARTITION BY fit_id) AS stop_step FROM paired
)
SELECT fit_id, count(step_no) AS n_validations, max(step_no) FILTER (improves) AS best_step,
       min(val_loss) FILTER (improves) AS best_loss, stop_step,
       max(step_no) FILTER (improves AND (stop_step IS NULL OR step_no < stop_step)) AS kept_step
FROM (SELECT DISTINCT fit_id FROM training_losses) LEFT JOIN stopped USING (fit_id)
GROUP BY fit_id, stop_step
