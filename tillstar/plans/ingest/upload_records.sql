-- The typed records of every upload that has the standard header.
SELECT *,
       try_cast(regexp_extract(fields[1], '^[+-]?\d+$') AS BIGINT) AS order_id,
       try_cast(regexp_extract(fields[2], '^[+-]?\d+$') AS BIGINT) AS user_id,
       fields[3] AS product_id, fields[4] AS product_name, fields[5] AS category,
       try_cast(regexp_extract(fields[6], '^[+-]?\d+(\.\d\d?)?$') AS DECIMAL(12, 2)) AS price,
       try_cast(regexp_extract(fields[7], '^[+-]?\d+$') AS INTEGER) AS quantity,
       fields[8] AS order_date, fields[9] AS city
FROM (
    SELECT upload_id, line_no, line, ${line_fields} AS fields
    FROM ${upload_lines}
    WHERE accepted AND line NOT IN ('', ${standard_header})
)
