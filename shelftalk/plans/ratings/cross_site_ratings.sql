SELECT array_to_string(t.title_words, ' ') AS model_key, count(DISTINCT source) AS site_count,
       count(DISTINCT source || ':' || product_key) AS product_count, count(stars) AS rated_count,
       avg(stars) AS mean_stars,
       avg(stars) FILTER (source = 'hb') AS hb_mean,
       avg(stars) FILTER (source = 'az') AS az_mean,
       avg(stars) FILTER (source = 'n11') AS n11_mean,
       avg(stars) FILTER (source = 'ty') AS ty_mean
FROM titles t JOIN product_reviews USING (source, product_key)
WHERE len(t.title_words) > 0
GROUP BY model_key
HAVING count(DISTINCT source) >= 2
