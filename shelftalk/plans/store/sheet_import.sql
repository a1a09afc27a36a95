WITH lines AS (
    SELECT DISTINCT *, cells IS NOT DISTINCT FROM [
        'productTitle', 'commentTitle', 'buyerName', 'date', 'comment', 'votesLike', 'votesDislike', 'rating',
        'buyerAge', 'seller', 'verification', 'color', 'buyerLocation', 'totalRating', 'productURL'] AS is_header
    FROM sheet_rows
),
classified AS (
    SELECT *,
           CASE WHEN sheet_id NOT IN (SELECT sheet_id FROM lines WHERE row_no = 1 AND is_header) THEN 'bad_sheet'
                WHEN is_header THEN 'header'
                WHEN coalesce(list_count(cells), 0) = 0 THEN 'blank'
                WHEN len(cells) <> 15 THEN 'bad_width'
                ELSE 'imported' END AS status
    FROM lines
)
SELECT sheet_id, row_no, source, status,
       c[1] AS product_title,
       c[2] AS comment_title,
       c[3] AS buyer_name,
       c[4] AS "date",
       c[5] AS comment,
       c[6] AS votes_like,
       c[7] AS votes_dislike,
       CASE WHEN source = 'n11' AND regexp_full_match(c[8], '\[(''[^'']*''(, *''[^'']*'')*)?\]')
            THEN regexp_replace(c[8][3:-3], ''', *''', ' ', 'g') ELSE c[8] END AS rating,
       c[9] AS buyer_age,
       c[10] AS seller,
       CASE WHEN c[11] IN ('True', 'False') THEN lower(c[11]) ELSE c[11] END AS verification,
       c[12] AS color,
       c[13] AS buyer_location,
       c[14] AS total_rating,
       c[15] AS product_url
FROM (SELECT *, CASE WHEN status = 'imported' THEN cells END AS c FROM classified)
