SELECT run_id, url, capture_id, http_status, fetched_at, coalesce(length(body), 0) AS body_chars FROM responses
