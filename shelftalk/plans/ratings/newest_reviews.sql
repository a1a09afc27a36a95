SELECT source, product_key,
       CAST(row_number() OVER (PARTITION BY source, product_key ORDER BY review_date DESC, crawl_order) AS INT)
           AS place,
       review_date, stars, buyer_name, comment
FROM product_reviews WHERE review_date IS NOT NULL
QUALIFY place <= 10
