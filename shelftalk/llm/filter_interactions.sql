WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic,
           concat(CASE WHEN len(words) < 100 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(content, '[A-Z]')) > 10 * length(content) THEN 'C' END,
                  CASE WHEN regexp_matches(content, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY content) THEN 'E' END) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
-- Every order is applied to every document. One that passes all filters counts as removed at step 6.
fates AS (
    SELECT *, coalesce(list_filter(range(1, 6), lambda n: contains(failed, filter_order[n]))[1], 6) AS removed_at
    FROM judged, orders WHERE length(filter_order) = 5
),
steps AS (
    SELECT part, filter_order, CAST(step AS INT) AS step,
           count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, filter_order[step])) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
           count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost
    FROM fates, range(1, 6) AS numbers(step)
    GROUP BY part, filter_order, numbers.step
)
SELECT *, CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley FROM steps
