SELECT source, to_timestamp((floor(epoch(fetched_at) / 900) - steps_back) * 900) AS window_start,
       count(*) AS attempts, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (http_status IN (403, 429)) AS blocked,
       avg(CAST(http_status IS DISTINCT FROM 200 AS INT)) AS failure_rate
FROM (SELECT source, fetched_at, http_status, unnest([0, 1, 2, 3]) AS steps_back FROM attempts)
GROUP BY source, window_start
