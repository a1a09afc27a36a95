WITH fetched AS (
    SELECT source, kind, DATE '1970-01-01' + CAST(floor(epoch(min(fetched_at)) / 86400) AS INT) AS fetch_day,
           arg_min(is_answer, capture_id) AS at_once, bool_or(is_answer) AS answered, count(*) AS tries,
           count(*) FILTER (http_status IS NULL) AS dropped, count(*) FILTER (http_status <> 200) AS refused
    FROM attempts GROUP BY run_id, url, source, kind
)
SELECT source, kind, fetch_day, count(*) AS page_count,
       count(*) FILTER (at_once) AS first_try,
       count(*) FILTER (answered AND NOT at_once) AS after_retry,
       count(*) FILTER (NOT answered) AS unanswered,
       CAST(sum(tries) AS BIGINT) AS attempts,
       CAST(sum(dropped) AS BIGINT) AS transport_errors,
       CAST(sum(refused) AS BIGINT) AS http_errors
FROM fetched GROUP BY source, kind, fetch_day
