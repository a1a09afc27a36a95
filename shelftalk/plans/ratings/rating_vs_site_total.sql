WITH shown AS (
    SELECT t.source, product_key, site_rating, run_date AS seen_on
    FROM typed t JOIN runs USING (run_id) WHERE product_key IS NOT NULL AND site_rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.source, product_key ORDER BY run_date DESC, crawl_order DESC) = 1
)
SELECT source, product_key, s.site_rating, seen_on, count(stars) AS rated_count, avg(stars) AS mean_stars,
       CASE WHEN count(stars) = 0 THEN 'unrated'
            WHEN (s.site_rating - 0.5) * count(stars) > sum(stars) THEN 'site_higher'
            WHEN (s.site_rating + 0.5) * count(stars) < sum(stars) THEN 'site_lower'
            ELSE 'close' END AS verdict
FROM shown s LEFT JOIN product_reviews USING (source, product_key)
GROUP BY source, product_key, s.site_rating, seen_on
