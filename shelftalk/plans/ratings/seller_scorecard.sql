SELECT seller, count(*) AS review_count, count(DISTINCT source) AS site_count,
       count(DISTINCT source || ':' || product_key) AS product_count, count(stars) AS rated_count,
       avg(stars) AS mean_stars, median(CAST(stars AS DOUBLE)) AS median_stars,
       avg(CAST(stars <= 2 AS INT)) AS low_share
FROM distinct_reviews WHERE seller NOT IN ('', 'NE', 'n/a')
GROUP BY seller
