-- uses: reconcile_orders, reconcile_customers, reconcile_products, reconcile_order_items
-- uses: reconcile_payments, reconcile_reviews, reconcile_sellers, reconcile_geolocation
-- uses: dim_geography, dim_customer, dim_product, dim_seller, dim_time, payment_terms, sales_rows
SELECT layer, coalesce(name, 'total') AS table_name, sum(records)::BIGINT AS record_count
FROM (
    SELECT 'rdl', 'orders', count(*) FROM reconcile_orders
    UNION ALL SELECT 'rdl', 'customers', count(*) FROM reconcile_customers
    UNION ALL SELECT 'rdl', 'products', count(*) FROM reconcile_products
    UNION ALL SELECT 'rdl', 'order_items', count(*) FROM reconcile_order_items
    UNION ALL SELECT 'rdl', 'payments', count(*) FROM reconcile_payments
    UNION ALL SELECT 'rdl', 'reviews', count(*) FROM reconcile_reviews
    UNION ALL SELECT 'rdl', 'sellers', count(*) FROM reconcile_sellers
    UNION ALL SELECT 'rdl', 'geolocation', count(*) FROM reconcile_geolocation
    UNION ALL SELECT 'dw', 'dim_geography', count(*) FROM dim_geography
    UNION ALL SELECT 'dw', 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dw', 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dw', 'dim_seller', count(*) FROM dim_seller
    UNION ALL SELECT 'dw', 'dim_time', count(*) FROM dim_time
    UNION ALL SELECT 'dw', 'dim_payment', count(*) FROM payment_terms
    UNION ALL SELECT 'dw', 'fact_sales', count(*) FROM sales_rows
) AS counts (layer, name, records)
GROUP BY layer, ROLLUP (name)
