WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
windows AS (SELECT *, unnest(range(1, octet_length(bytes) - 48)) AS start FROM texts),
marks AS (
    SELECT doc_id, start, true AS is_repeat
    FROM (SELECT doc_id, start, bytes[start:start + 49] AS content FROM windows)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
    UNION ALL
    SELECT doc_id, octet_length(bytes) + 1, false FROM texts
),
gaps AS (
    SELECT *, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS free_from FROM marks
    QUALIFY free_from IS NULL OR free_from < start
),
kept AS (
    SELECT doc_id, octet_length(any_value(bytes)) AS n_bytes, count(*) FILTER (is_repeat) AS n_spans,
           unhex(string_agg(hex(bytes[coalesce(free_from, 1):start - 1]), '' ORDER BY start)) AS rest
    FROM gaps JOIN texts USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_bytes, n_bytes - octet_length(rest) AS n_removed, n_spans,
       sha256(rest) AS kept_sha256
FROM kept
