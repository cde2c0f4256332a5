SELECT run_id, board IS NOT NULL AS readable, count(entries.model)::INT AS n_entries,
       first(entries.model ORDER BY entries.score, place) FILTER (entries.score IS NOT NULL) AS model,
       min(entries.score) AS score
FROM boards LEFT JOIN entries USING (run_id)
GROUP BY run_id, readable
