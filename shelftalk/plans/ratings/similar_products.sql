WITH members AS (
    SELECT source, product_key, len(title_words) AS size, unnest(title_words) AS word FROM titles
)
SELECT a.source AS source_a, a.product_key AS product_key_a, b.source AS source_b, b.product_key AS product_key_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.word = b.word AND a.source < b.source
GROUP BY a.source, a.product_key, a.size, b.source, b.product_key, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
