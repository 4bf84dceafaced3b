-- Every line of every upload, and whether its file has the standard header.
SELECT upload_id, lines[1] = ${standard_header} AS accepted,
       generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (
    SELECT upload_id,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM csv_uploads
    WHERE csv_text IS NOT NULL
)
