-- Every window of every document is compared with the windows of the benchmark.
WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
item_words AS (
    SELECT CAST(item_id AS VARCHAR) AS item, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark WHERE len(words) > 0
),
item_windows AS (
    SELECT item, size, words[place:place + size - 1] AS passage
    FROM item_words, unnest(range(1, len(words) - size + 2)) AS places(place)
),
document_windows AS (
    SELECT doc_id, size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda place: {'place': place, 'passage': words[place:place + size - 1]})) AS run
    FROM document_words, (SELECT DISTINCT size FROM item_words)
),
hit_words AS (
    SELECT doc_id, item, unnest(range(run.place, run.place + i.size)) AS word_no
    FROM document_windows d JOIN item_windows i ON run.passage = i.passage
),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item) FILTER (item IS NOT NULL)) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
