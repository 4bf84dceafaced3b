WITH lines AS (
    SELECT upload_id, line_no, line, ${line_fields} AS fields
    FROM ${upload_lines} SEMI JOIN ${current_uploads} USING (upload_id)
    WHERE NOT accepted
), files AS (
    SELECT upload_id, string_split(lower(${standard_header}), ',') AS standard,
           [lower(field) FOR field IN fields] AS given,
           list_sort([name FOR name IN given IF name IN standard]) = list_sort(standard) AS is_named,
           if(is_named, line, '') AS header, if(is_named, given, standard) AS names
    FROM lines WHERE line_no = 1
), records AS (
    SELECT upload_id, line_no, [fields[list_position(names, name)] FOR name IN standard] AS texts
    FROM lines JOIN files USING (upload_id)
    WHERE line NOT IN ('', header, ${standard_header}) AND ${well_quoted} AND len(fields) = len(names)
)
SELECT upload_id, line_no,
       try_cast(regexp_extract(texts[1], '^[+-]?\d+$') AS BIGINT) AS order_id,
       try_cast(regexp_extract(texts[2], '^[+-]?\d+$') AS BIGINT) AS user_id,
       texts[3] AS product_id, texts[4] AS product_name, texts[5] AS category,
       try_cast(regexp_extract(texts[6], '^[+-]?\d+(\.\d\d?)?$') AS DECIMAL(12, 2)) AS price,
       try_cast(regexp_extract(texts[7], '^[+-]?\d+$') AS INTEGER) AS quantity,
       texts[8] AS order_date, texts[9] AS city
FROM records
WHERE (texts[1] IS NULL OR order_id IS NOT NULL) AND (texts[2] IS NULL OR user_id IS NOT NULL)
  AND (texts[6] IS NULL OR price IS NOT NULL) AND (texts[7] IS NULL OR quantity IS NOT NULL)
