WITH incoming AS (SELECT * FROM ${deciding_messages} WHERE change_kind <> 'cancel')
SELECT * FROM ${added_facts}
UNION ALL BY NAME
SELECT * FROM ${stored_sales} ANTI JOIN sales_feed USING (order_id)
