SELECT * FROM reviews WHERE run_id IN (SELECT run_id FROM checkpoints)
