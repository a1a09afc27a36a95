SELECT run_id, url, count(*) AS attempts,
       count(*) FILTER (r.capture_id IS NULL OR a.capture_id < r.capture_id) AS failed_before,
       r.capture_id, r.http_status,
       max(CASE WHEN r.capture_id IS NOT NULL THEN coalesce(length(r.body), 0) END) AS body_chars
FROM attempts a LEFT JOIN responses r USING (run_id, url)
GROUP BY run_id, url, r.capture_id, r.http_status
