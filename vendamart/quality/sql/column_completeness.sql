-- uses: reconcile_orders, reconcile_customers, reconcile_products, reconcile_order_items
-- uses: reconcile_payments, reconcile_reviews, reconcile_sellers, reconcile_geolocation
WITH counts AS (
    SELECT 'orders' AS name, count(*) AS n, count(COLUMNS(*)) FROM reconcile_orders
    UNION ALL BY NAME
    SELECT 'customers' AS name, count(*) AS n, count(COLUMNS(*)) FROM reconcile_customers
    UNION ALL BY NAME
    SELECT 'products' AS name, count(*) AS n, count(COLUMNS(*)) FROM reconcile_products
    UNION ALL BY NAME
    SELECT 'order_items' AS name, count(*) AS n, count(COLUMNS(*)) FROM reconcile_order_items
    UNION ALL BY NAME
    SELECT 'payments' AS name, count(*) AS n, count(COLUMNS(*)) FROM reconcile_payments
    UNION ALL BY NAME
    SELECT 'reviews' AS name, count(*) AS n, count(COLUMNS(*)) FROM reconcile_reviews
    UNION ALL BY NAME
    SELECT 'sellers' AS name, count(*) AS n, count(COLUMNS(*)) FROM reconcile_sellers
    UNION ALL BY NAME
    SELECT 'geolocation' AS name, count(*) AS n, count(COLUMNS(*)) FROM reconcile_geolocation
)
SELECT name AS table_name, column_name, n AS total_records, filled_records,
    100 * filled_records / nullif(n, 0) AS completeness
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (name, n)) INTO NAME column_name VALUE filled_records)
WHERE column_name <> 'source_row' AND NOT starts_with(column_name, 'rdl_')
