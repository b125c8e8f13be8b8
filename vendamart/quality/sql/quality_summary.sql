-- uses: reconcile_orders, reconcile_customers, reconcile_products
SELECT *, 100 * valid_records / nullif(total_records, 0) AS quality_percentage
FROM (
    SELECT 'orders', count(*), count(*) FILTER (rdl_is_valid) FROM reconcile_orders
    UNION ALL SELECT 'customers', count(*), count(*) FILTER (rdl_is_valid) FROM reconcile_customers
    UNION ALL SELECT 'products', count(*), count(*) FILTER (rdl_is_valid) FROM reconcile_products
) AS counts (table_name, total_records, valid_records)
