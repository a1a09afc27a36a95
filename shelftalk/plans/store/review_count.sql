SELECT f.feed_id, f.source, count(s.run_id) AS feed_reviews,
       CAST(sum(count(s.run_id)) OVER (PARTITION BY f.source) AS BIGINT) AS site_reviews
FROM feeds f LEFT JOIN stored s USING (feed_id)
GROUP BY f.feed_id, f.source
