SELECT source, row_number() OVER (PARTITION BY source ORDER BY crawl_order) AS row_no,
       product_title, comment_title, buyer_name, "date", comment, votes_like, votes_dislike, rating,
       buyer_age, seller, verification, color, buyer_location, total_rating, product_url
FROM stored
