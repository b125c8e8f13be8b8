-- uses: reconcile_orders, reconcile_customers, reconcile_products, reconcile_order_items
-- uses: reconcile_payments, reconcile_reviews, reconcile_sellers, reconcile_geolocation
WITH validity AS (
    SELECT 'orders' AS table_name, rdl_is_valid AS ok, NULL::BIGINT AS zip FROM reconcile_orders
    UNION ALL SELECT 'customers', rdl_is_valid, NULL FROM reconcile_customers
    UNION ALL SELECT 'products', rdl_is_valid, NULL FROM reconcile_products
    UNION ALL SELECT 'order_items', true, NULL FROM reconcile_order_items
    UNION ALL SELECT 'payments', true, NULL FROM reconcile_payments
    UNION ALL SELECT 'reviews', true, NULL FROM reconcile_reviews
    UNION ALL SELECT 'sellers', true, NULL FROM reconcile_sellers
    UNION ALL SELECT 'geolocation', true, geolocation_zip_code_prefix FROM reconcile_geolocation
),
counts (table_name, check_type, total_records, valid_records, invalid_records, unique_zips) AS (
    SELECT table_name, 'validation', count(*), count(*) FILTER (ok), count(*) FILTER (NOT ok),
        nullif(count(DISTINCT zip), 0)
    FROM validity
    GROUP BY table_name
    UNION ALL
    SELECT 'customers', 'completeness', count(*),
        count(*) FILTER (rdl_address_completeness_score = 1),
        count(*) FILTER (rdl_address_completeness_score < 1), NULL
    FROM reconcile_customers
    UNION ALL
    SELECT 'orders', 'accuracy', count(*),
        count(*) FILTER (delivered IS NULL OR delivered >= bought),
        count(*) FILTER (delivered < bought), NULL
    FROM (
        SELECT order_delivered_customer_date AS delivered, order_purchase_timestamp AS bought
        FROM reconcile_orders
    )
    UNION ALL
    SELECT 'order_items', 'consistency', count(*), count(parent.source_row),
        count(*) - count(parent.source_row), NULL
    FROM reconcile_order_items
    LEFT JOIN reconcile_orders AS parent USING (order_id)
)
SELECT * EXCLUDE (unique_zips),
    (round(10000 * valid_records / nullif(total_records, 0)) / 100)::DECIMAL(5, 2) AS quality_score,
    unique_zips
FROM counts
