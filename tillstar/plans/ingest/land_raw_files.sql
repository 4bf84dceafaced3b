SELECT bucket_name, object_key, upload_id, strlen(csv_text) AS size_bytes,
       md5(csv_text) AS content_md5, missing_sources
FROM (
    SELECT bucket_name, object_key, count(*) - count(csv_text) AS missing_sources
    FROM csv_uploads GROUP BY ALL
) LEFT JOIN ${current_uploads} USING (bucket_name, object_key)
