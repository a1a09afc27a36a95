WITH gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY run_id ORDER BY fetched_at) AS gap
    FROM attempts WHERE http_status IS DISTINCT FROM 200
)
SELECT run_id, min(fetched_at) AS started_at, source, max(fetched_at) AS ended_at,
       count(*) AS failures, count(DISTINCT url) AS url_count
FROM (SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY run_id ORDER BY fetched_at) AS spell FROM gaps)
GROUP BY run_id, source, spell
HAVING count(*) >= 3
