SELECT DISTINCT source, product_key, month_start,
       count(*) OVER (by_month RANGE CURRENT ROW) AS rated_count,
       avg(stars) OVER (by_month RANGE CURRENT ROW) AS mean_stars,
       avg(stars) OVER (by_month RANGE INTERVAL 2 MONTH PRECEDING) AS rolling_mean,
       avg(stars) OVER (by_month RANGE UNBOUNDED PRECEDING) AS running_mean
FROM (
    SELECT *, CAST(date_trunc('month', review_date) AS DATE) AS month_start
    FROM product_reviews WHERE stars IS NOT NULL AND review_date IS NOT NULL
)
WINDOW by_month AS (PARTITION BY source, product_key ORDER BY month_start)
