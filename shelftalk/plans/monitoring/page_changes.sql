SELECT run_id, kind, feed_id,
       count(*) FILTER (earlier IS NULL) AS first_seen,
       count(*) FILTER (earlier = content) AS unchanged,
       count(*) FILTER (earlier <> content) AS changed
FROM (
    SELECT run_id, kind, feed_id, coalesce(body, '') AS content,
           lag(coalesce(body, '')) OVER (PARTITION BY feed_id, url ORDER BY run_id) AS earlier
    FROM responses JOIN runs USING (run_id)
)
GROUP BY run_id, kind, feed_id
