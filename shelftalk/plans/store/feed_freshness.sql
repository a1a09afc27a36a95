WITH last_commits AS (
    SELECT m.feed_id, m.cutoff, r.run_date FROM marks m LEFT JOIN runs r USING (run_id)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY m.feed_id)
)
SELECT f.feed_id, f.source, c.run_date AS last_commit_date,
       CAST((SELECT max(run_date) FROM runs) - c.run_date AS INT) AS days_stale,
       coalesce(c.cutoff, DATE '1900-01-01') AS cutoff,
       (SELECT count(*) FROM run_states r WHERE r.feed_id = f.feed_id AND state = 'pending') AS pending_runs,
       (SELECT max(review_date) FROM typed t JOIN runs r USING (run_id)
        WHERE t.feed_id = f.feed_id AND review_date <= r.run_date) AS newest_review_date
FROM feeds f LEFT JOIN last_commits c USING (feed_id)
