SELECT run_id, listing_page, product_pos, variant_pos, page_no, pos, source,
       product_key, review_date, stars, likes, dislikes, age, verified, site_rating,
       CASE WHEN t.seller NOT IN ('', 'NE', 'n/a') THEN t.seller END AS seller,
       CASE WHEN t.color NOT IN ('', 'NE', 'n/a') THEN t.color END AS color,
       CASE WHEN t.buyer_location NOT IN ('', 'NE', 'n/a') THEN t.buyer_location END AS buyer_location,
       list_filter([
           CASE WHEN t.product_title = 'NE' THEN 'product_title' END,
           CASE WHEN t.comment_title = 'NE' THEN 'comment_title' END,
           CASE WHEN t.buyer_name = 'NE' THEN 'buyer_name' END,
           CASE WHEN t."date" = 'NE' THEN 'date' END,
           CASE WHEN t.comment = 'NE' THEN 'comment' END,
           CASE WHEN t.votes_like = 'NE' THEN 'votes_like' END,
           CASE WHEN t.votes_dislike = 'NE' THEN 'votes_dislike' END,
           CASE WHEN t.rating = 'NE' THEN 'rating' END,
           CASE WHEN t.buyer_age = 'NE' THEN 'buyer_age' END,
           CASE WHEN t.seller = 'NE' THEN 'seller' END,
           CASE WHEN t.verification = 'NE' THEN 'verification' END,
           CASE WHEN t.color = 'NE' THEN 'color' END,
           CASE WHEN t.buyer_location = 'NE' THEN 'buyer_location' END,
           CASE WHEN t.total_rating = 'NE' THEN 'total_rating' END,
           CASE WHEN t.product_url = 'NE' THEN 'product_url' END
       ], lambda name: name IS NOT NULL) AS missing
FROM typed t
