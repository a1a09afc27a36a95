-- What each document loses to runs of 50 words that a document with a smaller id also has.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT row_no, doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
),
passages AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, (passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage)) IS TRUE AS starts_repeat
    FROM passages
),
covered AS (
    SELECT row_no, place, word, bool_or(starts_repeat) OVER behind AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts
LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
