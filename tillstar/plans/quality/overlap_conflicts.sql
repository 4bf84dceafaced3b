WITH sides AS (
    SELECT order_id, stored,
           list_sort(list(DISTINCT COLUMNS(['city', 'order_date', 'quantity', 'total_price', 'user_id'])))
    FROM (
        SELECT *, false AS stored FROM ${enrich_sales}
        UNION ALL BY NAME SELECT *, true AS stored FROM stored_facts
    )
    GROUP BY order_id, stored
)
SELECT order_id, concat_ws(',',
    if(a.city IS DISTINCT FROM b.city, 'city', NULL),
    if(a.order_date IS DISTINCT FROM b.order_date, 'order_date', NULL),
    if(a.quantity IS DISTINCT FROM b.quantity, 'quantity', NULL),
    if(a.total_price IS DISTINCT FROM b.total_price, 'total_price', NULL),
    if(a.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL)
) AS differences
FROM sides a JOIN sides b USING (order_id)
WHERE a.stored AND NOT b.stored AND differences <> ''
