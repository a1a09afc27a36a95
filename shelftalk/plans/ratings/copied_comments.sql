SELECT array_to_string(words, ' ') AS wording, count(*) AS review_count,
       count(DISTINCT source || ':' || coalesce(buyer_name, '')) AS buyer_count,
       count(DISTINCT source || ':' || product_key) AS product_count,
       count(*) FILTER (verified) AS verified_count, avg(stars) AS mean_stars,
       min(review_date) AS first_date, max(review_date) AS last_date
FROM (SELECT *, regexp_extract_all(folded_comment, '[0-9\p{L}]+') AS words FROM distinct_reviews)
WHERE len(words) >= 5
GROUP BY wording
HAVING buyer_count >= 3
