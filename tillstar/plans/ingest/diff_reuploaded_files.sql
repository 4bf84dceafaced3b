WITH pairs AS (
    SELECT upload_id, bucket_name, object_key,
           lag(upload_id) OVER (
               PARTITION BY bucket_name, object_key ORDER BY uploaded_at, upload_id
           ) AS previous_upload_id
    FROM csv_uploads WHERE csv_text IS NOT NULL
), lines AS (
    SELECT upload_id, line, count(*) AS n FROM ${upload_lines} WHERE line <> '' GROUP BY ALL
), counted AS (
    SELECT *,
           (SELECT coalesce(sum(n), 0) FROM lines WHERE upload_id = p.upload_id) AS lines_now,
           (SELECT coalesce(sum(n), 0) FROM lines WHERE upload_id = p.previous_upload_id) AS lines_before,
           (SELECT coalesce(sum(least(a.n, b.n)), 0) FROM lines a JOIN lines b USING (line)
            WHERE a.upload_id = p.previous_upload_id AND b.upload_id = p.upload_id) AS kept
    FROM pairs p WHERE previous_upload_id IS NOT NULL
)
SELECT upload_id, previous_upload_id, bucket_name, object_key, kept::BIGINT AS lines_kept,
       (lines_now - kept)::BIGINT AS lines_added, (lines_before - kept)::BIGINT AS lines_removed
FROM counted
