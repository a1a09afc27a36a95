SELECT source, column_name,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(*) FILTER (cell = 'NE') AS ne_count,
       count(*) FILTER (cell = 'n/a') AS na_count,
       count(*) FILTER (cell NOT IN ('', 'NE', 'n/a')) AS given_count,
       CAST(max(length(cell)) FILTER (cell NOT IN ('', 'NE', 'n/a')) AS INT) AS max_length
FROM stored UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
       product_title, comment_title, buyer_name, "date", comment, votes_like, votes_dislike, rating,
       buyer_age, seller, verification, color, buyer_location, total_rating, product_url))
GROUP BY source, column_name
