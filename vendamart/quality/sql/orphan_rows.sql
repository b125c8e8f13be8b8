-- uses: reconcile_orders, reconcile_customers, reconcile_products, reconcile_order_items
SELECT 'Orders without customers' AS check_name, source_row, order_id, customer_id AS missing_id
FROM reconcile_orders ANTI JOIN reconcile_customers USING (customer_id)
UNION ALL
SELECT 'Order items without products', source_row, order_id, product_id
FROM reconcile_order_items ANTI JOIN reconcile_products USING (product_id)
UNION ALL
SELECT 'Order items without orders', source_row, order_id, order_id
FROM reconcile_order_items ANTI JOIN reconcile_orders USING (order_id)
