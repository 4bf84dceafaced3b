WITH incoming AS (
    SELECT * FROM raw_sales ANTI JOIN stored_facts USING (order_id) WHERE order_id IS NOT NULL
)
SELECT *, true AS is_new FROM ${added_facts}
UNION ALL BY NAME
SELECT *, false AS is_new FROM ${stored_sales}
