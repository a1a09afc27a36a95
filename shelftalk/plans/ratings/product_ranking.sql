SELECT *, rank() OVER (PARTITION BY source ORDER BY round(score, 6) DESC) AS place
FROM (
    SELECT source, product_key, count(*) AS rated_count, avg(stars) AS mean_stars,
           (sum(stars) + 10 * any_value(site_mean)) / (count(*) + 10) AS score
    FROM (SELECT *, avg(stars) OVER (PARTITION BY source) AS site_mean FROM product_reviews WHERE stars IS NOT NULL)
    GROUP BY source, product_key
)
