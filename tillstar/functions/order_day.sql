-- The text column order_date read as a date.
CASE WHEN regexp_full_match(order_date, '(?s)\s*\d{4}(-\d\d?(-\d\d?([ T].*)?)?)?\s*')
      AND regexp_extract(order_date, '\d+') <> '0000'
     THEN try_cast(array_to_string(
         (string_split(regexp_extract(order_date, '[\d-]+'), '-') || ['1', '1'])[1:3], '-'
     ) AS DATE)
END
