-- uses: keyed_source_rows, reconcile_orders, reconcile_customers, reconcile_products
WITH errors AS (
    SELECT 'orders' AS table_name, source_row, rdl_validation_errors FROM reconcile_orders
    UNION ALL
    SELECT 'customers', source_row, rdl_validation_errors
    FROM raw_customers JOIN reconcile_customers USING (customer_id)
    UNION ALL
    SELECT 'products', source_row, rdl_validation_errors
    FROM raw_products JOIN reconcile_products USING (product_id)
),
explained AS (
    SELECT table_name, source_row, rdl_validation_errors,
        min(source_row) OVER (PARTITION BY table_name, key) AS winner,
        CASE WHEN key IS NULL AND table_name <> 'orders' THEN 'unusable key'
            WHEN key IS NOT NULL AND source_row <> winner THEN 'repeated key'
            WHEN rdl_validation_errors <> '' THEN 'invalid'
        END AS reason
    FROM keyed_source_rows
    LEFT JOIN errors USING (table_name, source_row)
)
SELECT table_name, source_row, reason,
    if(reason = 'repeated key', winner, NULL) AS kept_source_row,
    if(reason = 'invalid', rdl_validation_errors, NULL) AS errors
FROM explained
WHERE reason IS NOT NULL
