-- uses: located_points
-- Every row of the eight sources with its key as a list of texts; null if the key is unusable.
SELECT table_name, source_row, landed_at, if(list_count(parts) = len(parts), parts, NULL) AS key
FROM (
    SELECT 'orders' AS table_name, source_row, landed_at, [order_id] AS parts FROM raw_orders
    UNION ALL SELECT 'customers', source_row, landed_at, [customer_id] FROM raw_customers
    UNION ALL SELECT 'products', source_row, landed_at, [product_id] FROM raw_products
    UNION ALL SELECT 'sellers', source_row, landed_at, [seller_id] FROM raw_sellers
    UNION ALL SELECT 'reviews', source_row, landed_at, [review_id] FROM raw_reviews
    UNION ALL
    SELECT 'order_items', source_row, landed_at, [order_id, order_item_id::VARCHAR]
    FROM raw_order_items
    UNION ALL
    SELECT 'payments', source_row, landed_at, [order_id, payment_sequential::VARCHAR]
    FROM raw_payments
    UNION ALL
    SELECT 'geolocation', source_row, raw_geolocation.landed_at, [
        point.geolocation_zip_code_prefix::VARCHAR,
        point.geolocation_lat::VARCHAR,
        point.geolocation_lng::VARCHAR
    ]
    FROM raw_geolocation
    LEFT JOIN located_points AS point USING (source_row)
)
