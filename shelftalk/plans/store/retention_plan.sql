WITH judged AS (
    SELECT a.source, run_id, coalesce(length(a.body), 0) AS size,
           CASE WHEN s.state IS NULL THEN 'unfinished'
                WHEN s.state = 'pending' THEN 'pending'
                WHEN last_runs.feed_id IS NOT NULL THEN 'recent'
                ELSE 'expired' END AS fate,
           fate IN ('unfinished', 'pending') OR (fate = 'recent' AND r.url IS NOT NULL) AS stays
    FROM attempts a LEFT JOIN run_states s USING (run_id) LEFT JOIN responses r USING (run_id, capture_id)
    LEFT JOIN (SELECT feed_id, max(run_id) AS run_id FROM marks GROUP BY feed_id) last_runs USING (run_id)
)
SELECT source, fate AS state, count(DISTINCT run_id) AS runs,
       count(*) AS attempts, count(*) FILTER (stays) AS attempts_kept,
       CAST(sum(size) AS BIGINT) AS chars, CAST(coalesce(sum(size) FILTER (stays), 0) AS BIGINT) AS chars_kept
FROM judged GROUP BY source, fate
