WITH taken AS (
    SELECT m.feed_id, lag(cutoff, 1, DATE '1900-01-01') OVER (PARTITION BY m.feed_id ORDER BY run_id) + 1 AS first_day,
           CASE WHEN cutoff = run_date - 1 THEN cutoff ELSE run_date END AS last_day
    FROM marks m JOIN runs USING (run_id)
    QUALIFY first_day <= last_day
),
borders AS (
    SELECT feed_id, border,
           (SELECT count(*) FROM taken t WHERE t.feed_id = b.feed_id AND border BETWEEN first_day AND last_day) AS times
    FROM (SELECT feed_id, first_day AS border FROM taken UNION SELECT feed_id, last_day + 1 FROM taken) b
),
spans AS (
    SELECT feed_id, border AS first_day, lead(border) OVER (PARTITION BY feed_id ORDER BY border) - 1 AS last_day,
           times AS times_collected
    FROM (SELECT * FROM borders QUALIFY times <> lag(times, 1, 0) OVER (PARTITION BY feed_id ORDER BY border))
    QUALIFY last_day IS NOT NULL
)
SELECT s.feed_id, first_day, last_day, times_collected, count(t.run_id) AS stored_rows,
       count(DISTINCT (source, product_key, buyer_name, "date", comment_title, comment))
           FILTER (t.run_id IS NOT NULL) AS distinct_reviews
FROM spans s LEFT JOIN typed t ON t.feed_id = s.feed_id AND review_date BETWEEN first_day AND last_day
GROUP BY ALL
