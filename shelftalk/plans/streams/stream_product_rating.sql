SELECT source, product_key, count(*) AS review_count, count(stars) AS rated_count, avg(stars) AS mean_stars,
       max(review_date) AS newest_review_date
FROM product_reviews
GROUP BY source, product_key
