SELECT source, product_key, title, count(*) AS review_count, count(stars) AS rated_count,
       count(*) FILTER (stars = 1) AS stars_1,
       count(*) FILTER (stars = 2) AS stars_2,
       count(*) FILTER (stars = 3) AS stars_3,
       count(*) FILTER (stars = 4) AS stars_4,
       count(*) FILTER (stars = 5) AS stars_5,
       avg(stars) AS mean_stars, avg(stars) FILTER (verified) AS verified_mean
FROM product_reviews LEFT JOIN titles USING (source, product_key)
GROUP BY source, product_key, title
