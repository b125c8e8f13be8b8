-- uses: keyed_source_rows
WITH texts (table_name, source_row, ids, labels, state) AS (
    SELECT 'orders', source_row, [order_id, customer_id, order_status], NULL::VARCHAR, NULL::VARCHAR
    FROM raw_orders
    UNION ALL
    SELECT 'customers', source_row, [customer_id, customer_unique_id], customer_city, customer_state
    FROM raw_customers
    UNION ALL
    SELECT 'products', source_row, [product_id], product_category_name, NULL FROM raw_products
    UNION ALL
    SELECT 'sellers', source_row, [seller_id], seller_city, seller_state FROM raw_sellers
    UNION ALL
    SELECT 'reviews', source_row, [review_id, order_id], review_comment_title, NULL FROM raw_reviews
    UNION ALL
    SELECT 'order_items', source_row, [order_id, product_id, seller_id], NULL, NULL
    FROM raw_order_items
    UNION ALL
    SELECT 'payments', source_row, [order_id, payment_type], NULL, NULL FROM raw_payments
),
pointers (table_name, source_row, parent, id) AS (
    SELECT 'orders', source_row, 'customers', customer_id FROM raw_orders
    UNION ALL SELECT 'order_items', source_row, 'orders', order_id FROM raw_order_items
    UNION ALL SELECT 'order_items', source_row, 'products', product_id FROM raw_order_items
    UNION ALL SELECT 'order_items', source_row, 'sellers', seller_id FROM raw_order_items
    UNION ALL SELECT 'payments', source_row, 'orders', order_id FROM raw_payments
    UNION ALL SELECT 'reviews', source_row, 'orders', order_id FROM raw_reviews
),
refused (table_name, constraint_type, source_row) AS (
    SELECT table_name, 'not_null', source_row FROM keyed_source_rows WHERE key IS NULL
    UNION ALL
    SELECT table_name, 'primary_key', source_row
    FROM keyed_source_rows
    WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, key) > 1
    UNION ALL
    SELECT table_name, 'length', source_row
    FROM texts
    WHERE list_max(list_transform(ids, lambda id: length(id))) > 50
        OR length(labels) > 100 OR length(state) > 2
    UNION ALL
    SELECT pointers.table_name, 'foreign_key', pointers.source_row
    FROM pointers
    ANTI JOIN keyed_source_rows AS known ON known.table_name = parent AND known.key = [id]
    WHERE id IS NOT NULL
),
kinds AS (
    SELECT table_name,
        unnest(['not_null', 'primary_key', 'length', 'foreign_key']) AS constraint_type
    FROM unnest(
        ['orders', 'customers', 'products', 'sellers', 'reviews', 'order_items', 'payments']
    ) AS sources (table_name)
)
SELECT table_name, constraint_type, count(DISTINCT source_row) AS violations
FROM kinds
LEFT JOIN refused USING (table_name, constraint_type)
GROUP BY ALL
