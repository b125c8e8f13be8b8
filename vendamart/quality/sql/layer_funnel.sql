-- uses: reconcile_orders, reconcile_customers, sales_rows, dim_customer
SELECT 'orders' AS entity,
    (SELECT count(*) FROM raw_orders) AS source_records,
    (SELECT count(*) FROM reconcile_orders WHERE rdl_is_valid) AS rdl_valid_records,
    (SELECT count(DISTINCT order_id) FROM sales_rows) AS dw_records
UNION ALL
SELECT 'customers',
    (SELECT count(*) FROM raw_customers),
    (SELECT count(*) FROM reconcile_customers WHERE rdl_is_valid),
    (SELECT count(*) FROM dim_customer)
