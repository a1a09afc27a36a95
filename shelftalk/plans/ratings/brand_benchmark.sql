WITH branded AS (
    SELECT source, t.title_words_in_order[1] AS brand, product_key, feed_id, stars
    FROM product_reviews
    JOIN (
        SELECT *, regexp_extract_all(lower(translate(title, 'İIı', 'iii')), '[0-9\p{L}]+') AS title_words_in_order
        FROM titles
    ) t USING (source, product_key)
    WHERE stars IS NOT NULL AND brand IS NOT NULL
),
brands AS (
    SELECT source, brand, count(*) AS rated_count, count(DISTINCT product_key) AS product_count,
           count(DISTINCT feed_id) AS feed_count, avg(stars) AS mean_stars, list(DISTINCT feed_id) AS feed_ids
    FROM branded GROUP BY source, brand
)
SELECT b.* EXCLUDE (feed_ids), r.*, rated_count / (rated_count + rival_count) AS review_share
FROM brands b, LATERAL (
    SELECT count(*) AS rival_count, avg(stars) AS rival_mean
    FROM branded other WHERE other.brand <> b.brand AND list_contains(b.feed_ids, other.feed_id)
) r
