-- The latest upload with content for each bucket and key.
SELECT * FROM csv_uploads
WHERE csv_text IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bucket_name, object_key ORDER BY uploaded_at DESC, upload_id DESC
) = 1
