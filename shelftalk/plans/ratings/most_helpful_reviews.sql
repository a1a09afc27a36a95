SELECT source, product_key, side,
       CAST(row_number() OVER (PARTITION BY source, product_key, side
                               ORDER BY net_votes DESC, review_date DESC NULLS LAST, crawl_order) AS INT) AS place,
       net_votes, stars, review_date, comment
FROM (
    SELECT *, coalesce(likes, 0) - coalesce(dislikes, 0) AS net_votes,
           CASE WHEN stars >= 4 THEN 'favourable' ELSE 'critical' END AS side
    FROM product_reviews WHERE stars IS NOT NULL AND folded_comment IS NOT NULL
)
WHERE net_votes > 0
QUALIFY place <= 3
