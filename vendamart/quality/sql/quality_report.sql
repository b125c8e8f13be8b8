-- uses: column_completeness, orphan_rows, business_rule_violations
SELECT 'completeness' AS section,
    table_name || '.' || column_name AS check_name,
    completeness AS score,
    NULL::BIGINT AS failed_records
FROM column_completeness
WHERE check_name IN (
    'orders.order_id', 'orders.customer_id', 'orders.order_status',
    'customers.customer_id', 'customers.customer_city', 'customers.customer_state',
    'products.product_id', 'products.product_category_name'
)
UNION ALL
SELECT section, check_name, NULL, count(source_row)
FROM (VALUES
    ('consistency', 'Orders without customers'),
    ('consistency', 'Order items without products'),
    ('accuracy', 'Negative prices or freight'),
    ('accuracy', 'Invalid date sequences')
) AS checks (section, check_name)
LEFT JOIN (FROM orphan_rows UNION ALL FROM business_rule_violations) USING (check_name)
GROUP BY section, check_name
