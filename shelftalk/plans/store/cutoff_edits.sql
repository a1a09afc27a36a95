SELECT m.feed_id, CAST(row_number() OVER (PARTITION BY m.feed_id ORDER BY run_id) AS INT) AS entry_no,
       'run' AS cause, run_id, run_date AS collected_until, cutoff,
       CAST(greatest(cutoff - run_date, 0) AS INT) AS days_skipped,
       CAST(greatest(run_date - cutoff, 0) AS INT) AS days_reopened
FROM marks m JOIN runs USING (run_id)
QUALIFY entry_no > 0 AND cutoff - run_date NOT IN (0, -1)
