SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, product_key) AS INT) AS place,
       product_key, title, count(*) AS review_count
FROM product_reviews LEFT JOIN titles USING (source, product_key)
GROUP BY source, product_key, title
QUALIFY place <= 24
