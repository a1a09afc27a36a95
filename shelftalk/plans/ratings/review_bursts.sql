SELECT source, product_key, review_date, count(*) AS review_count, week_before,
       count(*) FILTER (stars = 5) AS five_star, count(*) FILTER (verified) AS verified_count,
       count(DISTINCT folded_comment) AS comment_variants
FROM (
    SELECT *, count(*) OVER (PARTITION BY source, product_key ORDER BY review_date
                             RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS week_before
    FROM product_reviews WHERE review_date IS NOT NULL
)
GROUP BY source, product_key, review_date, week_before
HAVING count(*) >= 5 AND count(*) > week_before
