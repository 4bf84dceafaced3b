WITH header AS (
    SELECT upload_id, unnest(string_split(line, ',')) AS column_name, unnest(range(1, 10)) AS place
    FROM ${upload_lines} WHERE accepted AND line_no = 1
), cells AS (
    SELECT upload_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS cell
    FROM ${upload_records} WHERE ${well_quoted}
), fits AS (
    SELECT upload_id, place, count(*) AS value_count,
           bool_and(regexp_full_match(cell, '[+-]?\d+')) AS whole,
           bool_and(try_cast(cell AS INTEGER) IS NOT NULL) AS in_32_bits,
           bool_and(try_cast(cell AS BIGINT) IS NOT NULL) AS in_64_bits,
           bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) AS numbers,
           bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell NOT LIKE '0000%'
                    AND try_cast(cell AS DATE) IS NOT NULL) AS dates
    FROM cells WHERE cell IS NOT NULL GROUP BY ALL
)
SELECT upload_id, column_name,
       CASE WHEN whole AND in_32_bits THEN 'int' WHEN whole AND in_64_bits THEN 'bigint'
            WHEN numbers THEN 'double' WHEN dates THEN 'date' ELSE 'string' END AS inferred_type,
       coalesce(value_count, 0) AS value_count
FROM header LEFT JOIN fits USING (upload_id, place)
