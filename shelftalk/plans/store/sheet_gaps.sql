WITH lines AS (
    SELECT DISTINCT *, cells IS NOT DISTINCT FROM [
        'productTitle', 'commentTitle', 'buyerName', 'date', 'comment', 'votesLike', 'votesDislike', 'rating',
        'buyerAge', 'seller', 'verification', 'color', 'buyerLocation', 'totalRating', 'productURL'] AS is_header
    FROM sheet_rows
)
SELECT sheet_id, source, count(*) AS review_rows, count(*) FILTER (is_missing) AS missing_rows,
       min(row_no) FILTER (is_missing) AS first_missing_row
FROM (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM stored s
        WHERE s.source = l.source
          AND coalesce(s.product_key, '') = coalesce(split_part(cells[15], '?', 1), '')
          AND coalesce(s.comment_title, '') = coalesce(cells[2], '')
          AND coalesce(s.buyer_name, '') = coalesce(cells[3], '')
          AND coalesce(s."date", '') = coalesce(cells[4], '')
          AND coalesce(s.comment, '') = coalesce(cells[5], '')
    ) AS is_missing
    FROM lines l
    WHERE NOT is_header AND len(cells) = 15 AND list_count(cells) > 0
      AND sheet_id IN (SELECT sheet_id FROM lines WHERE row_no = 1 AND is_header)
)
GROUP BY sheet_id, source
