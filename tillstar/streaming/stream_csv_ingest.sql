SELECT bucket_name, object_key, upload_id, accepted, count(r.line_no) AS sale_count,
       sum(quantity)::BIGINT AS units, sum(${line_total}) AS revenue
FROM ${current_uploads}
JOIN (SELECT DISTINCT upload_id, accepted FROM ${upload_lines}) USING (upload_id)
LEFT JOIN ${upload_records} r USING (upload_id)
GROUP BY ALL
