WITH low AS (
    SELECT regexp_extract_all(folded_comment, '[0-9\p{L}]+') AS words, count(*) OVER () AS low_reviews
    FROM distinct_reviews WHERE stars <= 2 AND folded_comment IS NOT NULL
)
SELECT phrase, count(*) AS support_estimate, low_reviews
FROM (
    SELECT low_reviews,
           unnest(list_distinct(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])))
               AS phrase
    FROM low
)
GROUP BY phrase, low_reviews
HAVING count(*) >= 0.005 * low_reviews
