SELECT run_id, listing_page, product_pos, variant_pos, page_no, pos, feed_id,
       row_number() OVER (PARTITION BY feed_id ORDER BY crawl_order) AS row_no,
       rank() OVER (PARTITION BY feed_id ORDER BY run_id) - 1 AS rows_before
FROM stored
