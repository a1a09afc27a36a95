SELECT run_id, listing_page, product_pos, variant_pos, page_no, pos, source,
       product_title, comment_title, buyer_name, "date", comment, votes_like, votes_dislike, rating,
       buyer_age, seller, verification, color, buyer_location, total_rating, product_url,
       count(*) OVER same_review AS copies, count(DISTINCT feed_id) OVER same_review AS feed_count
FROM stored
WINDOW same_review AS (PARTITION BY source, product_key, buyer_name, "date", comment_title, comment)
QUALIFY crawl_order = max(crawl_order) OVER same_review
