WITH RECURSIVE nodes(source, kind, fetch_day, parent, path, content) AS (
    SELECT source, kind, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE), CAST(NULL AS VARCHAR), '$',
           TRY_CAST(body AS JSON)
    FROM responses WHERE source IN ('hb', 'ty') AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT source, kind, fetch_day, CASE WHEN json_type(content) = 'OBJECT' THEN n.path END,
           n.path || CASE WHEN json_type(content) = 'OBJECT' THEN '.' || child.key ELSE '[]' END, child.last_value
    FROM nodes n, LATERAL (SELECT key, arg_max(value, id) AS last_value FROM json_each(content) GROUP BY key) child
    WHERE json_type(content) IN ('OBJECT', 'ARRAY')
),
typed_nodes AS (
    SELECT * EXCLUDE (content),
           CASE WHEN json_type(content) IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(json_type(content))
                WHEN json_type(content) = 'VARCHAR' THEN 'string'
                WHEN json_type(content) <> 'NULL' THEN 'number' END AS type
    FROM nodes
),
daily AS (
    SELECT source, kind, parent, path, fetch_day, count(*) AS occurrences,
           list_sort(list(DISTINCT type) FILTER (type IS NOT NULL)) AS types
    FROM typed_nodes WHERE parent IS NOT NULL GROUP BY ALL
),
object_days AS (
    SELECT *, lag(fetch_day) OVER (PARTITION BY source, kind, parent ORDER BY fetch_day) AS previous_day
    FROM (SELECT DISTINCT source, kind, path AS parent, fetch_day FROM typed_nodes WHERE type = 'object')
)
SELECT d.source, d.kind, p.path, d.fetch_day, previous_day,
       CASE WHEN now.path IS NOT NULL AND was.path IS NULL THEN 'added'
            WHEN now.path IS NULL AND was.path IS NOT NULL THEN 'removed'
            WHEN now.types <> was.types THEN 'retyped' END AS change,
       coalesce(now.occurrences, 0) AS occurrences, coalesce(was.occurrences, 0) AS previous_occurrences,
       coalesce(now.types, []) AS types, coalesce(was.types, []) AS previous_types
FROM object_days d
JOIN (SELECT DISTINCT source, kind, parent, path FROM daily) p USING (source, kind, parent)
LEFT JOIN daily now ON (now.source, now.kind, now.path, now.fetch_day) = (d.source, d.kind, p.path, d.fetch_day)
LEFT JOIN daily was ON (was.source, was.kind, was.path, was.fetch_day) = (d.source, d.kind, p.path, previous_day)
WHERE previous_day IS NOT NULL AND change IS NOT NULL
