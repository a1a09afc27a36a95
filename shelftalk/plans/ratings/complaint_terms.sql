WITH comments AS (
    SELECT *, count(*) FILTER (stars <= 2) OVER site AS lows, count(*) FILTER (stars >= 4) OVER site AS highs
    FROM distinct_reviews WHERE folded_comment IS NOT NULL
    WINDOW site AS (PARTITION BY source)
),
counts AS (
    SELECT source, word, lows, highs,
           count(*) FILTER (stars <= 2) AS low_count, count(*) FILTER (stars >= 4) AS high_count
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(folded_comment, '[0-9\p{L}]+'))) AS word FROM comments)
    GROUP BY source, word, lows, highs
)
SELECT source,
       CAST(row_number() OVER (PARTITION BY source ORDER BY (low_count + 1) / (high_count + 1) DESC, word) AS INT)
           AS place,
       word, low_count, high_count, (low_count + 1) / (high_count + 1) * (highs + 2) / (lows + 2) AS lift
FROM counts WHERE low_count >= 3
QUALIFY place <= 50
