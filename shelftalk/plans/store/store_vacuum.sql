SELECT run_id, r.source, state, count(*) AS rows_before, count(*) FILTER (state <> 'abandoned') AS rows_after
FROM reviews r JOIN run_states USING (run_id)
GROUP BY run_id, r.source, state
