SELECT upload_id, line_no, 'bad_header' AS reason, line AS line_text
FROM ${upload_lines} WHERE NOT accepted AND line_no = 1
UNION ALL
SELECT upload_id, line_no,
       CASE WHEN NOT ${well_quoted} THEN 'bad_quoting'
            WHEN len(fields) <> 9 THEN 'field_count'
            WHEN fields[1] IS NOT NULL AND order_id IS NULL
              OR fields[2] IS NOT NULL AND user_id IS NULL
              OR fields[6] IS NOT NULL AND price IS NULL
              OR fields[7] IS NOT NULL AND quantity IS NULL THEN 'bad_number' END AS reason,
       line
FROM ${upload_records} WHERE reason IS NOT NULL
