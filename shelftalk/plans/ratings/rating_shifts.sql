WITH dated AS (
    SELECT source, product_key, review_date, stars FROM product_reviews
    WHERE stars IS NOT NULL AND review_date IS NOT NULL
),
splits AS (
    SELECT source, product_key, shift_date,
           count(*) FILTER (review_date < shift_date) AS count_before,
           count(*) FILTER (review_date >= shift_date) AS count_after,
           avg(stars) FILTER (review_date < shift_date) AS mean_before,
           avg(stars) FILTER (review_date >= shift_date) AS mean_after
    FROM (SELECT DISTINCT source, product_key, review_date AS shift_date FROM dated)
    JOIN dated USING (source, product_key)
    GROUP BY source, product_key, shift_date
)
SELECT *, (mean_after - mean_before) * sqrt(count_before * count_after / (count_before + count_after)) AS shift_score
FROM splits WHERE count_before >= 5 AND count_after >= 5
QUALIFY row_number() OVER (PARTITION BY source, product_key ORDER BY round(abs(shift_score), 6) DESC, shift_date) = 1
