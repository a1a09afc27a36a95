WITH
-- One row per committed run. A cutoff that is not a plain date lets every review pass.
marks AS (
    SELECT DISTINCT run_id, feed_id,
           coalesce(CASE WHEN regexp_full_match(cutoff, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cutoff >= '0001'
                         THEN TRY_CAST(cutoff AS DATE) END, DATE '1900-01-01') AS cutoff
    FROM checkpoints
),
run_states AS (
    SELECT r.*,
           CASE WHEN r.run_id IN (SELECT run_id FROM marks) THEN 'committed'
                WHEN EXISTS (SELECT 1 FROM marks m WHERE m.feed_id = r.feed_id AND m.run_id > r.run_id)
                THEN 'abandoned' ELSE 'pending' END AS state
    FROM runs r
),
-- Fetch attempts, once each, and the one that counts for each run and URL.
attempts AS (
    SELECT DISTINCT *,
           coalesce(http_status = 200 OR (source = 'ty' AND kind = 'reviews' AND http_status IS NOT NULL), false)
               AS is_answer
    FROM captures
),
responses AS (
    SELECT * FROM attempts WHERE is_answer
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY capture_id) = 1
),
-- The rows of committed runs. crawl_order ranks them by lineage.
stored AS (
    SELECT r.*, m.feed_id,
           CASE WHEN product_url IS NOT NULL THEN split_part(product_url, '?', 1) END AS product_key,
           row_number() OVER (ORDER BY run_id, listing_page, product_pos, variant_pos, page_no, pos) AS crawl_order
    FROM reviews r JOIN marks m USING (run_id)
),
date_tokens AS (
    SELECT *, regexp_extract_all("date", '[^\p{Z}\t\n\v\f\r\x{85}]+') AS tokens,
           CASE WHEN regexp_full_match(tokens[1], '[0-9]+') THEN tokens ELSE tokens[2:] END AS spelled
    FROM stored
),
date_texts AS (
    SELECT * EXCLUDE (tokens, spelled),
           CASE WHEN source IN ('hb', 'ty') THEN "date"[1:10]
                WHEN source = 'n11' THEN tokens[1][7:10] || '-' || tokens[1][4:5] || '-' || tokens[1][1:2]
                WHEN source = 'az' AND length(spelled[1]) <= 2
                THEN spelled[3] || '-'
                     || lpad(CAST(list_position(['Ocak', 'Şubat', 'Mart', 'Nisan', 'Mayıs', 'Haziran', 'Temmuz',
                                                 'Ağustos', 'Eylül', 'Ekim', 'Kasım', 'Aralık'], spelled[2])
                                  AS VARCHAR), 2, '0')
                     || '-' || lpad(spelled[1], 2, '0') END AS iso_text
    FROM date_tokens
),
-- Stored rows with the values of their cells.
typed AS (
    SELECT * EXCLUDE (iso_text),
           CASE WHEN regexp_full_match(iso_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND iso_text >= '0001'
                THEN TRY_CAST(iso_text AS DATE) END AS review_date,
           CAST(CASE WHEN source IN ('hb', 'ty') AND regexp_full_match(rating, '[1-5]') THEN TRY_CAST(rating AS INT)
                     WHEN source = 'az' AND regexp_full_match(rating, '5 üzerinden [1-5],0 yıldız')
                     THEN TRY_CAST(rating[13] AS INT)
                     WHEN source = 'n11' AND regexp_full_match(rating, 'rating r(20|40|60|80|100)')
                     THEN TRY_CAST(rating[9:] AS INT) // 20 END AS INT) AS stars,
           CASE WHEN source <> 'az' AND regexp_full_match(votes_like, '[0-9]{1,9}') THEN TRY_CAST(votes_like AS INT)
                WHEN source = 'az' AND votes_like = 'Bir kişi faydalı buldu' THEN 1
                WHEN source = 'az'
                     AND regexp_full_match(votes_like, '([0-9]{1,9}|[0-9]{1,3}(\.[0-9]{3}){1,2}) kişi faydalı buldu')
                THEN TRY_CAST(replace(split_part(votes_like, ' ', 1), '.', '') AS INT) END AS likes,
           CASE WHEN regexp_full_match(votes_dislike, '[0-9]{1,9}') THEN TRY_CAST(votes_dislike AS INT) END AS dislikes,
           CASE WHEN regexp_full_match(buyer_age, '[0-9]{1,9}') THEN TRY_CAST(buyer_age AS INT) END AS age,
           CASE WHEN verification = 'true' OR (source = 'az' AND verification = 'Onaylı alışveriş') THEN true
                WHEN verification = 'false' THEN false END AS verified,
           TRY_CAST(CASE WHEN source = 'hb' AND regexp_full_match(total_rating, '[0-9]\.[0-9]') THEN total_rating
                         WHEN source = 'az' AND regexp_full_match(total_rating, '5 üzerinden [0-9],[0-9]')
                         THEN replace(total_rating[13:], ',', '.') END AS DECIMAL(3, 2)) AS site_rating,
           CASE WHEN comment NOT IN ('', 'NE', 'n/a')
                THEN lower(translate(comment, 'İIı', 'iii')) END AS folded_comment,
           CASE WHEN product_title NOT IN ('', 'NE', 'n/a') THEN product_title END AS given_title,
           list_sort(list_distinct(regexp_extract_all(lower(translate(given_title, 'İIı', 'iii')), '[0-9\p{L}]+')))
               AS title_words
    FROM date_texts
),
-- The latest copy of each review.
distinct_reviews AS (
    SELECT * FROM typed
    QUALIFY crawl_order
        = max(crawl_order) OVER (PARTITION BY source, product_key, buyer_name, "date", comment_title, comment)
),
product_reviews AS (
    SELECT * FROM distinct_reviews WHERE product_key IS NOT NULL
),
titles AS (
    SELECT source, product_key, given_title AS title, title_words
    FROM typed WHERE product_key IS NOT NULL AND given_title IS NOT NULL
    QUALIFY crawl_order = max(crawl_order) OVER (PARTITION BY source, product_key)
)
