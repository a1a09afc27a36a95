SELECT source, product_key, color_key, count(*) AS rated_count, avg(stars) AS mean_stars,
       any_value(whole_mean) AS product_mean, count(*) / any_value(whole_count) AS review_share
FROM (
    SELECT *, avg(stars) OVER product AS whole_mean, count(*) OVER product AS whole_count,
           CASE WHEN color NOT IN ('NE', 'n/a') THEN trim(lower(translate(color, 'İIı', 'iii')), ' ') END AS color_key
    FROM product_reviews WHERE stars IS NOT NULL
    WINDOW product AS (PARTITION BY source, product_key)
)
WHERE color_key <> ''
GROUP BY source, product_key, color_key
