-- uses: seller_metrics, reconcile_products, reconcile_order_items, reconcile_payments
-- uses: reconcile_reviews
SELECT table_name, unnest(columns) AS column_name, total_records, filled_records,
    100 * filled_records / nullif(total_records, 0) AS completeness
FROM (
    SELECT 'sellers', ['rdl_total_orders', 'rdl_total_revenue', 'rdl_active_status'],
        count(*), count(*)
    FROM seller_metrics
    UNION ALL
    SELECT 'sellers', ['rdl_avg_rating'], count(*), count(rdl_avg_rating) FROM seller_metrics
    UNION ALL
    SELECT 'products', ['rdl_category_hierarchy_1', 'rdl_category_hierarchy_2'], count(*), count(*)
    FROM reconcile_products
    UNION ALL
    SELECT 'order_items', ['rdl_item_profit_estimate'],
        count(*), count(*) FILTER (price >= 0 AND freight_value >= 0)
    FROM reconcile_order_items
    UNION ALL
    SELECT 'payments', ['rdl_payment_method_count', 'rdl_is_multi_payment'], count(*), count(*)
    FROM reconcile_payments
    UNION ALL
    SELECT 'payments', ['rdl_total_order_value'], count(*), count(rdl_total_order_value)
    FROM reconcile_payments
    UNION ALL
    SELECT 'reviews', ['rdl_sentiment_score', 'rdl_review_category'],
        count(*), count(review_comment_message)
    FROM reconcile_reviews
) AS counts (table_name, columns, total_records, filled_records)
