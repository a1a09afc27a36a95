SELECT r.run_id, r.feed_id, r.state, m.run_id AS previous_run_id, coalesce(m.cutoff, DATE '1900-01-01') AS cutoff
FROM run_states r ASOF LEFT JOIN marks m ON r.feed_id = m.feed_id AND r.run_id > m.run_id
